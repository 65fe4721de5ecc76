"""Month-over-month and year-over-year change of the index, by row position or by calendar month.

Both forms are window functions partitioned by group. The fact table holds one row per
(month, group), so a group's partition is bounded by the calendar (a few hundred months)
however many groups and loads the warehouse accumulates. Rows without a group or month, of which there may be any number,
take no part in the windows: each gets a partition of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricedex.functions import scalars as S

FACT_COLUMNS = ["record_id", "batch_id", "date_id", "group_id", "index_value",
                "mom_change", "yoy_change", "load_timestamp"]


def recalculate_changes(facts: DataFrame) -> DataFrame:
    """Every fact with mom/yoy change against the row 1 and 12 before it in its group by date_id.

    Rows without a group or a month take NULL changes and are not counted as rows.
    """
    keyed = F.col("group_id").isNotNull() & F.col("date_id").isNotNull()
    w = Window.partitionBy("group_id", F.when(~keyed, F.col("record_id"))).orderBy("date_id", "record_id")
    # Unkeyed rows get no current value, hence NULL changes. Guarding the input rather than
    # the result keeps the generated code small enough for the JIT compiler.
    current = F.when(keyed, F.col("index_value"))
    earlier = facts.withColumns(
        {"_prev1": F.lag("index_value", 1).over(w), "_prev12": F.lag("index_value", 12).over(w)}
    )
    return earlier.withColumns(
        {
            "mom_change": S.pct_change(current, "_prev1"),
            "yoy_change": S.pct_change(current, "_prev12"),
        }
    ).select(*FACT_COLUMNS)


def calendar_changes(facts: DataFrame, months: DataFrame) -> DataFrame:
    """Change against the same group's fact exactly one and twelve calendar months earlier.

    A range frame over the month count picks the row at that exact distance, or none across a
    gap, so the whole computation is one shuffle by group.
    """
    dated = facts.join(F.broadcast(months.select("date_id", "full_date")), "date_id", "left")
    dated = dated.withColumn("_m", S.month_index("full_date"))
    ok = F.col("full_date").isNotNull() & F.col("group_id").isNotNull()
    w = Window.partitionBy("group_id", F.when(~ok, F.col("record_id"))).orderBy("_m")
    dated = dated.withColumns(
        {
            "_at1": F.max("index_value").over(w.rangeBetween(-1, -1)),
            "_at12": F.max("index_value").over(w.rangeBetween(-12, -12)),
        }
    )
    current = F.when(ok, F.col("index_value"))
    return dated.select(
        "record_id",
        "full_date",
        "group_id",
        S.pct_change(current, "_at1").alias("mom_change"),
        S.pct_change(current, "_at12").alias("yoy_change"),
    )


def published_change_check(facts: DataFrame, months: DataFrame, published: DataFrame) -> DataFrame:
    """Calculated changes beside those that the publisher states (see :func:`~pricedex.operators.exports.published_changes`).

    One row per fact and horizon with a published change. ``difference`` is calculated minus published.
    """
    calculated = calendar_changes(facts, months).select(
        "record_id", "full_date", "group_id", F.explode(F.create_map(F.lit(1), "mom_change", F.lit(12), "yoy_change")).alias("horizon", "calculated_change"))
    return calculated.join(published.select("full_date", "group_id", "horizon", "published_change"), ["full_date", "group_id", "horizon"]).select(
        "record_id", "full_date", "group_id", "horizon", "calculated_change", "published_change",
        (F.col("calculated_change") - F.col("published_change")).cast("decimal(7,2)").alias("difference"))
