"""Report queries and views over the star schema.

Every report starts from :func:`star_join`: the fact table joined to the month and group
dimensions. The month dimension is broadcast explicitly (one row per calendar month); the group
dimension grows with the data, so it is left to adaptive execution, which broadcasts it when its
measured size is under ``spark.sql.autoBroadcastJoinThreshold`` and otherwise shuffles it.
Filters on group or month go to the dimension first so that the join prunes the facts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricedex.functions import scalars as S

MONTH_FIELDS = ["date_id", "full_date", "year", "quarter", "month_num", "month_name"]
GROUP_FIELDS = ["group_id", "group_name", "group_category"]
MEASURES = ["index_value", "mom_change", "yoy_change"]


def star_join(facts: DataFrame, months: DataFrame, groups: DataFrame) -> DataFrame:
    """Facts with their month and group attributes (inner joins on the surrogate keys)."""
    return (
        facts.join(F.broadcast(months.select(*MONTH_FIELDS)), "date_id", "inner")
        .join(groups.select(*GROUP_FIELDS), "group_id", "inner")
    )


def wide_rows(facts: DataFrame, months: DataFrame, groups: DataFrame) -> DataFrame:
    return star_join(facts, months, groups).select(
        "record_id", "full_date", "year", "quarter", "month_num", "month_name",
        "group_id", "group_name", "group_category", *MEASURES,
    )


def key_lookup(months: DataFrame, summary: DataFrame, full_date: dt.date, group_id: int) -> DataFrame:
    """The summary cell of one group in the month with the given first day."""
    month_ids = months.filter(F.col("full_date") == F.lit(full_date)).select("date_id")
    return summary.filter(F.col("group_id") == group_id).join(month_ids, "date_id", "left_semi")


def range_scan(facts: DataFrame, group_id: int, lo: int, hi: int) -> DataFrame:
    """One group's facts over an inclusive month-id range; both predicates reach the scan."""
    return facts.filter((F.col("group_id") == group_id) & F.col("date_id").between(lo, hi))


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of each named table, as one small union of global counts."""
    parts = [df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("table_name"), "n_rows")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def date_extremes(months: DataFrame, n: int = 5) -> DataFrame:
    """The n earliest and n latest months (top-k each, no full sort)."""
    dated = months.filter(F.col("full_date").isNotNull()).select("date_id", "full_date")
    early = dated.orderBy(F.col("full_date").asc()).limit(n).withColumn(
        "position", F.row_number().over(Window.orderBy(F.col("full_date").asc()))
    ).withColumn("side", F.lit("earliest"))
    late = dated.orderBy(F.col("full_date").desc()).limit(n).withColumn(
        "position", F.row_number().over(Window.orderBy(F.col("full_date").desc()))
    ).withColumn("side", F.lit("latest"))
    return early.unionByName(late).select("side", F.col("position").cast("int"), "date_id", "full_date")


def _numbered_top(df: DataFrame, order: list, n: int, cols: list[str]) -> DataFrame:
    """First n rows in the given order with position 1..n; the top-k is taken before numbering."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int")).select(
        "position", *cols
    )


def fact_listing(facts: DataFrame, months: DataFrame, groups: DataFrame, n: int = 30) -> DataFrame:
    wide = star_join(facts, months, groups)
    order = [F.col("group_name").asc(), F.col("full_date").asc(), F.col("record_id").asc()]
    return _numbered_top(wide, order, n, ["record_id", "full_date", "group_name", *MEASURES])


def series_page(facts: DataFrame, group_id: int, offset: int = 12, limit: int = 20) -> DataFrame:
    """Rows offset+1 .. offset+limit of one group's history in month-id order."""
    order = [F.col("date_id").asc(), F.col("record_id").asc()]
    page = facts.filter(F.col("group_id") == group_id).orderBy(*order).offset(offset).limit(limit)
    return page.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int")).select(
        "position", "record_id", "date_id", "group_id", *MEASURES
    )


def trend(facts: DataFrame, months: DataFrame, groups: DataFrame, group_name: str,
          start: dt.date, end: dt.date) -> DataFrame:
    """One group's facts between two inclusive dates, oldest first."""
    group = groups.filter(S.same_text_ci_ai("group_name", group_name))
    in_range = months.filter(F.col("full_date").between(F.lit(start), F.lit(end)))
    return (
        star_join(facts, in_range, group)
        .select("full_date", "group_name", *MEASURES)
        .orderBy("full_date")
    )


def _alerts(wide: DataFrame, threshold: float) -> DataFrame:
    return wide.filter(F.col("yoy_change") > F.lit(threshold))


def _alert_order() -> list:
    """Alerts sort highest change first, then by group name and month."""
    return [F.col("yoy_change").desc(), F.col("group_name").asc(), F.col("full_date").asc()]


def alerts_for_year(facts: DataFrame, months: DataFrame, groups: DataFrame, year: int,
                    threshold: float = S.ALERT_THRESHOLD) -> DataFrame:
    wide = star_join(facts, months.filter(F.col("year") == year), groups)
    return _alerts(wide, threshold).select("group_name", "full_date", "yoy_change").orderBy(*_alert_order())


def inflation_alerts(facts: DataFrame, months: DataFrame, groups: DataFrame,
                     threshold: float = S.ALERT_THRESHOLD) -> DataFrame:
    wide = star_join(facts, months, groups)
    return _alerts(wide, threshold).select("full_date", "group_name", "yoy_change").orderBy(*_alert_order())


def inflation_alerts_top(facts: DataFrame, months: DataFrame, groups: DataFrame,
                         threshold: float = S.ALERT_THRESHOLD, n: int = 10) -> DataFrame:
    alerts = _alerts(star_join(facts, months, groups), threshold)
    return _numbered_top(alerts, _alert_order(), n, ["full_date", "group_name", "yoy_change"])


def monthly_summary(facts: DataFrame, months: DataFrame, groups: DataFrame) -> DataFrame:
    return star_join(facts, months, groups).select(
        "full_date", "year", "quarter", "month_name", "group_name", "group_category", *MEASURES,
        S.inflation_level("yoy_change").alias("inflation_level"),
    )


def classify_facts(facts: DataFrame) -> DataFrame:
    return facts.select("record_id", "yoy_change", S.inflation_level("yoy_change").alias("inflation_level"))


def quarter_labels(months: DataFrame) -> DataFrame:
    return months.select("date_id", "full_date", S.quarter_label("full_date").alias("quarter_label"))


def headline_trend(facts: DataFrame, months: DataFrame, group_id: int = 1) -> DataFrame:
    return (
        facts.filter(F.col("group_id") == group_id)
        .join(F.broadcast(months.select("date_id", "full_date")), "date_id")
        .select("full_date", *MEASURES)
        .orderBy("full_date")
    )
