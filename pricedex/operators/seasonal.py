"""Seasonal adjustment of the index by the ratio to a centred twelve-month moving average."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricedex.functions import scalars as S


def seasonally_adjusted_index(facts: DataFrame, months: DataFrame) -> DataFrame:
    """Every group's index without its recurring yearly pattern: record_id, full_date, group_id, index_value, seasonal_factor, adjusted_index.

    A month's trend is the mean of the twelve months around it, the outer two counting half. The factor of a calendar month is
    the mean ratio of value to trend over all years, scaled so that the twelve factors have mean 1. A group gets no factors (NULL) if
    one of the calendar months never has a trend. Facts without a group or a positive index are left out; of several facts of
    one group and month, the one with the lowest record_id counts.

    All windows share one shuffle by group, and a group holds at most one row per calendar month.
    """
    dated = facts.filter(F.col("group_id").isNotNull() & (F.col("index_value") > 0)).join(
        F.broadcast(months.select("date_id", "full_date")), "date_id").select(
        "record_id", "full_date", "group_id", "index_value", S.month_index("full_date").alias("_m"))
    group = Window.partitionBy("group_id")
    in_time = group.orderBy("_m")
    single = dated.withColumn("_before", F.lag("_m").over(group.orderBy("_m", "record_id"))).filter(~F.col("_m").eqNullSafe(F.col("_before")))
    near, value = in_time.rangeBetween(-5, 5), S.hundredths("index_value")
    around = single.withColumns({
        "_inner": F.sum(value).over(near), "_n": F.count(F.lit(1)).over(near),
        "_first": F.max(value).over(in_time.rangeBetween(-6, -6)), "_last": F.max(value).over(in_time.rangeBetween(6, 6))})
    trend = F.when(F.col("_n") == 11, (F.col("_first") + 2 * F.col("_inner") + F.col("_last")) / 24)
    ratios = around.withColumn("_ratio", value / trend)
    names = [f"_mean{k}" for k in range(1, 13)]
    means = ratios.withColumns({name: F.avg(F.when(F.month("full_date") == k, F.col("_ratio"))).over(group) for k, name in enumerate(names, 1)})
    own = F.element_at(F.array(*names), F.month("full_date"))
    factor = own / (reduce(add, [F.col(name) for name in names]) / 12)
    return means.withColumn("seasonal_factor", factor).select(
        "record_id", "full_date", "group_id", "index_value", "seasonal_factor",
        (F.col("index_value").cast("double") / F.col("seasonal_factor")).alias("adjusted_index"))
