"""Datasets behind the dashboard pages: executive KPIs, drill-downs, comparisons and monitoring.

Each is one aggregate plan over the star join. Facts hold one row per (month, group), so a
per-group partition is bounded by the calendar and per-group windows never build a hot task;
grouped aggregates use partial (map-side) aggregation before their shuffle. Means are exact
means rounded half away from zero to two places.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricedex.functions import scalars as S
from pricedex.operators.exports import one_row_join
from pricedex.operators.numbering import running_total
from pricedex.plans.reports import star_join

HEADLINE_GROUP = 1


def headline_kpis(facts: DataFrame, months: DataFrame, groups: DataFrame,
                  threshold: float = S.ALERT_THRESHOLD) -> DataFrame:
    """One row: the latest month, the headline group's measures then, and groups in alert."""
    wide = star_join(facts, months, groups)
    latest = wide.agg(F.max("full_date").alias("latest_date"))
    at_latest = wide.join(F.broadcast(latest), wide["full_date"] == latest["latest_date"], "left_semi")
    is_head = F.col("group_id") == HEADLINE_GROUP
    cells = at_latest.agg(
        F.max(F.when(is_head, F.col("index_value"))).alias("index_value"),
        F.max(F.when(is_head, F.col("mom_change"))).alias("mom_change"),
        F.max(F.when(is_head, F.col("yoy_change"))).alias("yoy_change"),
        F.count_if(~is_head & (F.col("yoy_change") > F.lit(threshold))).alias("groups_in_alert"),
    )
    return one_row_join(latest, cells).select(
        "latest_date", "index_value", "mom_change", "yoy_change",
        S.inflation_level("yoy_change").alias("inflation_level"), "groups_in_alert",
    )


def latest_yoy_by_group(facts: DataFrame, months: DataFrame, groups: DataFrame) -> DataFrame:
    wide = star_join(facts, months, groups)
    latest = wide.groupBy("group_id", "group_name").agg(
        F.max("full_date").alias("full_date"),
        F.max_by("yoy_change", "full_date").alias("yoy_change"),
    )
    return latest.withColumn("inflation_level", S.inflation_level("yoy_change"))


def period_drilldown(facts: DataFrame, months: DataFrame, groups: DataFrame) -> DataFrame:
    """Mean index and YoY per group at year, quarter and month level, in one grouping-sets pass."""
    wide = star_join(facts, months, groups)
    g, y, q, m = "group_id", "year", "quarter", "month_num"
    cube = wide.groupingSets([[g, y], [g, y, q], [g, y, q, m]], g, y, q, m).agg(
        S.rounded_mean("index_value", "decimal(10,2)").alias("mean_index"),
        S.rounded_mean("yoy_change", "decimal(6,2)").alias("mean_yoy"),
        F.count(F.lit(1)).alias("n_facts"),
        F.grouping(q).alias("_gq"),
        F.grouping(m).alias("_gm"),
    )
    level = F.when(F.col("_gq") == 1, F.lit("year")).when(F.col("_gm") == 1, F.lit("quarter")).otherwise(F.lit("month"))
    return cube.select(level.alias("level"), g, y, q, m, "mean_index", "mean_yoy", "n_facts")


def period_kpis(facts: DataFrame, months: DataFrame, groups: DataFrame,
                start: dt.date, end: dt.date) -> DataFrame:
    in_range = months.filter(F.col("full_date").between(F.lit(start), F.lit(end)))
    wide = star_join(facts, in_range, groups).filter(F.col("index_value").isNotNull())
    kpis = wide.groupBy("group_id", "group_name").agg(
        F.min("full_date").alias("first_date"),
        F.min_by("index_value", "full_date").alias("first_index"),
        F.max("full_date").alias("last_date"),
        F.max_by("index_value", "full_date").alias("last_index"),
        F.min("index_value").alias("min_index"),
        F.max("index_value").alias("max_index"),
        S.rounded_mean("index_value", "decimal(10,2)").alias("mean_index"),
        F.count(F.lit(1)).alias("n_months"),
    )
    return kpis.withColumn("period_change", S.pct_change("last_index", "first_index"))


def commodity_comparison(facts: DataFrame, months: DataFrame, groups: DataFrame, month: dt.date) -> DataFrame:
    """All groups in one month with a dense YoY rank and the gap to the headline change.

    The rank is taken over the distinct YoY values (at most the decimal(6,2) domain), then joined
    back, so no window ever holds the month's group rows in one task.
    """
    wide = star_join(facts, months.filter(F.col("full_date") == F.lit(month)), groups)
    head = wide.filter(F.col("group_id") == HEADLINE_GROUP).agg(F.max("yoy_change").alias("_head_yoy"))
    rankable = (F.col("group_id") != HEADLINE_GROUP) & F.col("yoy_change").isNotNull()
    ranks = (
        wide.filter(rankable).select(F.col("yoy_change").alias("_v")).distinct()
        .withColumn("yoy_rank", F.dense_rank().over(Window.orderBy(F.col("_v").desc())).cast("int"))
    )
    ranked = wide.join(F.broadcast(ranks), rankable & (wide["yoy_change"] == ranks["_v"]), "left")
    return one_row_join(ranked, head).select(
        "group_id", "group_name", "group_category", "index_value", "yoy_change", "yoy_rank",
        (F.col("yoy_change") - F.col("_head_yoy")).cast("decimal(7,2)").alias("gap_to_headline"),
    )


def alert_distribution(facts: DataFrame, months: DataFrame, groups: DataFrame,
                       threshold: float = S.ALERT_THRESHOLD) -> DataFrame:
    alerts = star_join(facts, months, groups).filter(F.col("yoy_change") > F.lit(threshold))
    return alerts.groupBy("group_id", "group_name", "year").agg(
        F.count(F.lit(1)).alias("n_alert_months"), F.max("yoy_change").alias("peak_yoy")
    )


def high_inflation_periods(facts: DataFrame, months: DataFrame, groups: DataFrame,
                           threshold: float = S.ALERT_THRESHOLD) -> DataFrame:
    """Each group's unbroken runs of calendar months above the threshold, with their peak and the earliest month holding it.

    Months in alert that follow each other share the difference between their month number and their position among the
    group's alerts. A run is ``ongoing`` if the group has no known change after it.
    """
    known = star_join(facts, months, groups).filter(F.col("yoy_change").isNotNull())
    monthly = known.groupBy("group_id", "group_name", "full_date").agg(F.max("yoy_change").alias("yoy_change"))
    group = Window.partitionBy("group_id")
    alerts = monthly.withColumn("_latest", F.max("full_date").over(group)).filter(F.col("yoy_change") > F.lit(threshold))
    runs = alerts.withColumn("_run", S.month_index("full_date") - F.row_number().over(group.orderBy("full_date")))
    return runs.groupBy("group_id", "group_name", "_run").agg(
        F.min("full_date").alias("first_month"),
        F.max("full_date").alias("last_month"),
        F.count(F.lit(1)).alias("n_months"),
        F.max("yoy_change").alias("peak_yoy"),
        F.min_by("full_date", F.struct(-F.col("yoy_change"), F.col("full_date"))).alias("peak_month"),
        (F.max("full_date") == F.max("_latest")).alias("ongoing"),
    ).drop("_run")


def load_history(log: DataFrame) -> DataFrame:
    """Each load run with its duration and the running total of inserted rows.

    The running total follows the start times, runs without one last.
    """
    order = [F.col("started_at").asc_nulls_last(), F.col("log_id").asc()]
    inserted = F.coalesce(F.col("rows_inserted"), F.lit(0))
    return running_total(log, order, inserted, "running_rows").select(
        "log_id", "status", "load_type", "rows_inserted", "started_at", "completed_at",
        S.floor_seconds_between("started_at", "completed_at").alias("duration_seconds"),
        "running_rows",
    )


def time_intelligence(facts: DataFrame, months: DataFrame) -> DataFrame:
    """Index a calendar year earlier and year-to-date mean index per group and month.

    Facts without a group count together as one. There may be any number of them, so they are summed up per month
    before the windows, and the months' measures are broadcast back to them.
    """
    dated = facts.join(F.broadcast(months.select("date_id", "full_date", "year")), "date_id").withColumn(
        "_m", S.month_index("full_date")
    )
    last_year = Window.partitionBy("group_id").orderBy("_m").rangeBetween(-12, -12)
    ytd = Window.partitionBy("group_id", "year").orderBy("_m").rangeBetween(Window.unboundedPreceding, 0)

    def measured(rows: DataFrame) -> DataFrame:
        """``rows`` hold the greatest index, the sum of all in hundredths and their number."""
        return rows.withColumns({
            "index_last_year": F.max("_top").over(last_year), "_ytd_sum": F.sum("_sum").over(ytd), "_ytd_n": F.sum("_n").over(ytd)})

    top, total, n = F.max("index_value"), F.sum(S.hundredths("index_value")), F.count("index_value")
    loose = dated.filter(F.col("group_id").isNull())
    by_month = measured(loose.groupBy("group_id", "year", "full_date", "_m").agg(top.alias("_top"), total.alias("_sum"), n.alias("_n")))
    columns = ["group_id", "full_date", "index_value", "index_last_year", "_ytd_sum", "_ytd_n"]
    grouped = measured(dated.filter(F.col("group_id").isNotNull()).withColumns({
        "_top": F.col("index_value"), "_sum": S.hundredths("index_value"), "_n": F.col("index_value").isNotNull().cast("long")}))
    rest = loose.join(F.broadcast(by_month.select("full_date", *columns[3:])), "full_date")
    return grouped.select(columns).unionByName(rest.select(columns)).select(
        "group_id", "full_date", "index_value", "index_last_year",
        S.rounded_mean_from("_ytd_sum", "_ytd_n", "decimal(10,2)").alias("ytd_mean_index"),
    )


def group_rebase(facts: DataFrame, months: DataFrame, base_month: dt.date) -> DataFrame:
    """Every group's index history with the index of ``base_month`` as 100, for comparison with series published
    on that base. NULL where the group has no index in that month, or 0."""
    dated = facts.join(F.broadcast(months.select("date_id", "full_date")), "date_id")
    base = dated.filter(F.col("full_date") == F.lit(base_month)).groupBy("group_id").agg(
        F.min_by("index_value", "record_id").alias("_base")
    )
    return dated.join(base, "group_id", "left").select(
        "record_id", "full_date", "group_id", "index_value", S.rebased("index_value", "_base").alias("rebased_index")
    )


def peak_yoy(facts: DataFrame, months: DataFrame, groups: DataFrame, year: int) -> DataFrame:
    """Greatest YoY per group within a year and the earliest month holding it."""
    wide = star_join(facts, months.filter(F.col("year") == year), groups).filter(F.col("yoy_change").isNotNull())
    return wide.groupBy("group_id", "group_name").agg(
        F.max("yoy_change").alias("peak_yoy"),
        F.min_by("full_date", F.struct(-F.col("yoy_change"), F.col("full_date"))).alias("peak_date"),
    )


def seasonal_profile(facts: DataFrame, months: DataFrame, groups: DataFrame) -> DataFrame:
    wide = star_join(facts, months, groups)
    return wide.groupBy("group_id", "group_name", "month_num").agg(
        S.rounded_mean("mom_change", "decimal(6,2)").alias("mean_mom"),
        F.count("mom_change").alias("n_values"),
    )


def sustained_inflation(facts: DataFrame, months: DataFrame, groups: DataFrame,
                        threshold: float = S.ALERT_THRESHOLD, span: int = 12) -> DataFrame:
    """Per group over the latest ``span`` calendar months: facts, mean and lowest YoY, alerts."""
    wide = star_join(facts, months, groups)
    latest = wide.agg(F.max("full_date").alias("_latest"))
    window = one_row_join(wide, latest).filter(
        (F.col("full_date") > F.add_months("_latest", -span)) & (F.col("full_date") <= F.col("_latest"))
    )
    return window.groupBy("group_id", "group_name").agg(
        F.count(F.lit(1)).alias("n_months"),
        S.rounded_mean("yoy_change", "decimal(6,2)").alias("mean_yoy"),
        F.min("yoy_change").alias("min_yoy"),
        F.count_if(F.col("yoy_change") > F.lit(threshold)).alias("n_alert_months"),
    )


def inflation_level_mix(facts: DataFrame, months: DataFrame) -> DataFrame:
    """Facts per (year, inflation level), excluding the headline total."""
    dated = facts.filter(~F.col("group_id").eqNullSafe(HEADLINE_GROUP)).join(
        F.broadcast(months.select("date_id", "year")), "date_id"
    )
    return dated.groupBy("year", S.inflation_level("yoy_change").alias("inflation_level")).agg(
        F.count(F.lit(1)).alias("n_facts")
    )


def group_coverage(facts: DataFrame, months: DataFrame, groups: DataFrame) -> DataFrame:
    wide = star_join(facts, months, groups)
    cov = wide.groupBy("group_id", "group_name", "group_category").agg(
        F.min("full_date").alias("first_date"),
        F.max("full_date").alias("last_date"),
        F.count(F.lit(1)).alias("n_months"),
        F.count_if(F.col("index_value").isNull()).alias("n_null_index"),
    )
    span = S.month_index("last_date") - S.month_index("first_date") + 1
    return cov.select(
        "group_id", "group_name", "group_category", "first_date", "last_date", "n_months",
        (span - F.col("n_months")).alias("n_missing"), "n_null_index",
    )


def category_rollup(facts: DataFrame, months: DataFrame, groups: DataFrame,
                    threshold: float = S.ALERT_THRESHOLD) -> DataFrame:
    """Per group category and month, the groups reporting and their mean, highest and alerting
    year-over-year change; the headline total is left out, since it is the sum of the others.

    One aggregate over the star join: partial sums per category travel through the shuffle, never
    the group rows, so a category holding most groups does not build a hot task.
    """
    wide = star_join(facts, months, groups).filter(F.col("group_id") != HEADLINE_GROUP)
    return wide.groupBy("group_category", "full_date").agg(
        F.count(F.lit(1)).alias("n_groups"),
        S.rounded_mean("yoy_change", "decimal(6,2)").alias("mean_yoy"),
        F.max("yoy_change").alias("max_yoy"),
        F.count_if(F.col("yoy_change") > F.lit(threshold)).alias("n_alert_groups"),
    )
