"""Runnable jobs: each takes a SparkSession and the folder of landed tables and returns a DataFrame.

Read-only reports read ``<root>/<table>.parquet`` directly. Jobs that change tables work on a
fresh warehouse under the session's ``spark.checkpoint.dir``: they start from the landed tables,
write what changes there and never write to ``root``. Parameters are the defaults the
reporting pages use; the underlying functions in :mod:`pricedex.plans`, :mod:`pricedex.operators`
and :mod:`pricedex.streaming` take any value.
"""

from __future__ import annotations

import datetime as dt
import glob
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricedex.functions import scalars as S
from pricedex.operators import changes as CH
from pricedex.operators import exports as X
from pricedex.operators import history as H
from pricedex.operators import loading as L
from pricedex.operators import quality as Q
from pricedex.operators import seasonal as SA
from pricedex.operators import summary as SM
from pricedex.plans import dashboard as D
from pricedex.plans import maintenance as M
from pricedex.plans import publishing as P
from pricedex.plans import reports as R
from pricedex.sources import csv_exports as CSV
from pricedex.sources import tables as T
from pricedex.sources.store import Warehouse, new_work_root
from pricedex.streaming import refresh as ST

# Clock of the housekeeping and sync jobs: midnight UTC on the first day of 2027.
NOW = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)
SOURCE_SYSTEM = "NSO_CPI_PORTAL"
REPORT_YEAR = 2022
PERIOD = (dt.date(2020, 1, 1), dt.date(2024, 12, 31))
TREND_GROUP = "Food and soft drinks"
COMPARISON_MONTH = dt.date(2024, 6, 1)
LOOKUP_DATE, LOOKUP_GROUP = dt.date(2025, 10, 1), 1
RANGE_GROUP, RANGE_LO, RANGE_HI = 5, 300, 350
DELETE_KEY = (512, 1)
REBASE_MONTH = dt.date(2019, 12, 1)
BASE_MONTH = dt.date(2023, 12, 1)  # where the warehouse's index is 100


def work_warehouse(spark: SparkSession, root: str, label: str) -> Warehouse:
    """A fresh warehouse under the session's checkpoint folder, seeded from the landed tables."""
    return _work(spark, root, label)


def _wh(spark: SparkSession, root: str) -> Warehouse:
    return Warehouse(spark, root)


def _work(spark: SparkSession, root: str, label: str, start_empty: frozenset[str] = frozenset()) -> Warehouse:
    return Warehouse(spark, root, new_work_root(spark, label), start_empty)


def _fmg(spark: SparkSession, root: str):
    wh = _wh(spark, root)
    return wh.facts, wh.months, wh.groups


# Landed export lines -------------------------------------------------------------------------

def series_filter(spark: SparkSession, root: str) -> DataFrame:
    return X.series_filter(_wh(spark, root).export_lines)


def numeric_filter(spark: SparkSession, root: str) -> DataFrame:
    return X.numeric_filter(_wh(spark, root).export_lines)


def parse_month(spark: SparkSession, root: str) -> DataFrame:
    return X.parse_month_table(_wh(spark, root).export_lines)


def calendar_parts(spark: SparkSession, root: str) -> DataFrame:
    return X.calendar_parts(_wh(spark, root).export_lines)


def parse_index_value(spark: SparkSession, root: str) -> DataFrame:
    return X.parse_index_values(_wh(spark, root).export_lines)


def group_name_match(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return X.group_spellings(wh.export_lines, wh.groups)


def resolve_keys(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return X.resolve_keys(wh.export_lines, wh.groups, wh.months)


def new_rows(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return X.new_rows(wh.export_lines, wh.groups, wh.months, wh.facts)


def surrogate_keys(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return X.surrogate_keys(wh.export_lines, wh.groups, wh.months, wh.facts)


def date_dim_build(spark: SparkSession, root: str) -> DataFrame:
    return X.date_dim_build(_wh(spark, root).export_lines)


def date_dim_extend(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return X.date_dim_extend(wh.months, wh.export_lines)


def distinct_series(spark: SparkSession, root: str) -> DataFrame:
    return X.distinct_labels(_wh(spark, root).export_lines)


def distinct_groups(spark: SparkSession, root: str) -> DataFrame:
    return X.distinct_group_spellings(_wh(spark, root).export_lines)


def preview(spark: SparkSession, root: str) -> DataFrame:
    return X.preview(_wh(spark, root).export_lines, 5)


def export_profile(spark: SparkSession, root: str) -> DataFrame:
    return X.export_profile(_wh(spark, root).export_lines)


def load_stage_counts(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return X.load_stage_counts(wh.export_lines, wh.groups, wh.months, wh.facts)


def rejected_lines(spark: SparkSession, root: str) -> DataFrame:
    """The rejects, as written to the quarantine table of a fresh work warehouse."""
    return M.quarantine_rejects(_work(spark, root, "quarantine"))


def batch_failure_causes(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return L.batch_failure_causes(wh.export_lines, wh.groups, wh.months, wh.facts)


def ignored_revisions(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return L.ignored_revisions(wh.export_lines, wh.groups, wh.months, wh.facts)


def alerts_from_exports(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return L.alerts_from_exports(wh.export_lines, wh.groups, REPORT_YEAR)


def recover_from_other_bases(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return X.recover_from_other_bases(wh.export_lines, wh.groups, wh.months, wh.facts, BASE_MONTH)


def published_change_check(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return CH.published_change_check(wh.facts, wh.months, X.published_changes(wh.export_lines, wh.groups, wh.months))


def published_versions(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return H.published_versions(wh.export_lines, wh.groups)


def fact_provenance(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return H.fact_provenance(wh.facts, wh.export_lines, wh.groups, wh.months)


# CSV files -----------------------------------------------------------------------------------

def csv_ingest(spark: SparkSession, root: str) -> DataFrame:
    return CSV.csv_ingest(_wh(spark, root).csv_files)


def stage_csv_exports(spark: SparkSession, root: str) -> DataFrame:
    return M.stage_csv(_work(spark, root, "staging"), SOURCE_SYSTEM, NOW)


# Loads and table-changing jobs ----------------------------------------------------------------

def load_cpi_exports(spark: SparkSession, root: str) -> DataFrame:
    wh = _work(spark, root, "load")
    return M.load_exports(wh, wh.export_lines, NOW)


def rebuild_facts_from_exports(spark: SparkSession, root: str) -> DataFrame:
    empty = frozenset({"cpi_facts", "cpi_summary", "cpi_load_log", "cpi_months"})
    return M.rebuild_from_exports(_work(spark, root, "rebuild", empty), NOW)


def stream_cpi_refresh(spark: SparkSession, root: str) -> DataFrame:
    wh = _work(spark, root, "stream")
    query = ST.start_refresh(wh, T.table_path(root, "cpi_export_lines"), f"{wh.root}/_stream", NOW)
    query.awaitTermination()
    return ST.current_facts(wh)


def refresh_from_csv_files(spark: SparkSession, root: str) -> DataFrame:
    return M.refresh_from_csv(_work(spark, root, "refresh"), NOW)


def apply_revisions(spark: SparkSession, root: str) -> DataFrame:
    wh = _work(spark, root, "revisions")
    return M.apply_revisions(wh, wh.export_lines, NOW)


def new_inflation_alerts(spark: SparkSession, root: str) -> DataFrame:
    return M.new_alerts(_work(spark, root, "alerts"), NOW)


def publish_report(spark: SparkSession, root: str) -> DataFrame:
    return P.publish_report(_work(spark, root, "report"), NOW, *PERIOD)


def withdraw_load(spark: SparkSession, root: str) -> DataFrame:
    """Take back the last successful load."""
    wh = _work(spark, root, "withdraw")
    return M.withdraw_load(wh, M.last_successful_load(wh), NOW).select(
        "record_id", "batch_id", "date_id", "group_id", "index_value", "mom_change", "yoy_change")


def recalculate_changes(spark: SparkSession, root: str) -> DataFrame:
    return M.recalculate(_work(spark, root, "recalc"))


def purge_old_logs(spark: SparkSession, root: str) -> DataFrame:
    return M.purge_old_logs(_work(spark, root, "purge"), NOW)


def summary_backfill(spark: SparkSession, root: str) -> DataFrame:
    return M.refresh_summary(_work(spark, root, "backfill"), NOW)


def summary_sync(spark: SparkSession, root: str) -> DataFrame:
    return M.sync_summary(_work(spark, root, "sync"), NOW)


def delete_observations(spark: SparkSession, root: str) -> DataFrame:
    return M.delete_observation(_work(spark, root, "delete"), *DELETE_KEY)


def fact_append(spark: SparkSession, root: str, rows: DataFrame) -> DataFrame:
    """Append hand-keyed rows (batch_id, date_id, group_id, index_value) to a fresh work warehouse."""
    return M.append_facts(_work(spark, root, "append"), rows, NOW)


def fact_cluster(spark: SparkSession, root: str) -> DataFrame:
    return M.cluster_facts(_work(spark, root, "cluster"))


def calendar_changes(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return CH.calendar_changes(wh.facts, wh.months)


def seasonally_adjusted_index(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return SA.seasonally_adjusted_index(wh.facts, wh.months)


# Checks --------------------------------------------------------------------------------------

def check_non_negative(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return Q.non_negative(wh.facts, wh.summary)


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return Q.unique_keys(wh.facts, wh.summary, wh.months, wh.groups, wh.load_log)


def check_references(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return Q.references(wh.facts, wh.summary, wh.months, wh.groups, wh.load_log)


def check_domains(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return Q.domains(wh.export_lines, wh.groups, wh.load_log, wh.facts)


def data_quality(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return Q.data_quality(wh.facts, wh.summary, wh.months, wh.groups, wh.load_log)


def missing_months(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return Q.missing_months(wh.facts, wh.months)


def summary_drift(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return SM.drift(wh.facts, wh.summary)


# Reports -------------------------------------------------------------------------------------

def star_join(spark: SparkSession, root: str) -> DataFrame:
    return R.wide_rows(*_fmg(spark, root))


def monthly_summary(spark: SparkSession, root: str) -> DataFrame:
    return R.monthly_summary(*_fmg(spark, root))


def key_lookup(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return R.key_lookup(wh.months, wh.summary, LOOKUP_DATE, LOOKUP_GROUP)


def range_scan(spark: SparkSession, root: str) -> DataFrame:
    return R.range_scan(_wh(spark, root).facts, RANGE_GROUP, RANGE_LO, RANGE_HI)


def row_counts(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    names = ["cpi_export_lines", "cpi_months", "cpi_groups", "cpi_facts", "cpi_summary", "cpi_load_log"]
    return R.row_counts({n: wh.table(n) for n in names})


def date_extremes(spark: SparkSession, root: str) -> DataFrame:
    return R.date_extremes(_wh(spark, root).months, 5)


def fact_listing(spark: SparkSession, root: str) -> DataFrame:
    return R.fact_listing(*_fmg(spark, root), n=30)


def series_page(spark: SparkSession, root: str) -> DataFrame:
    return R.series_page(_wh(spark, root).facts, 1, offset=12, limit=20)


def trend(spark: SparkSession, root: str) -> DataFrame:
    return R.trend(*_fmg(spark, root), TREND_GROUP, *PERIOD)


def alerts_for_year(spark: SparkSession, root: str) -> DataFrame:
    return R.alerts_for_year(*_fmg(spark, root), REPORT_YEAR)


def inflation_alerts(spark: SparkSession, root: str) -> DataFrame:
    return R.inflation_alerts(*_fmg(spark, root))


def inflation_alerts_top(spark: SparkSession, root: str) -> DataFrame:
    return R.inflation_alerts_top(*_fmg(spark, root), n=10)


def classify_inflation(spark: SparkSession, root: str) -> DataFrame:
    return R.classify_facts(_wh(spark, root).facts)


def quarter_label(spark: SparkSession, root: str) -> DataFrame:
    return R.quarter_labels(_wh(spark, root).months)


def headline_trend(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return R.headline_trend(wh.facts, wh.months, 1)


# Dashboard -----------------------------------------------------------------------------------

def headline_kpis(spark: SparkSession, root: str) -> DataFrame:
    return D.headline_kpis(*_fmg(spark, root))


def latest_yoy_by_group(spark: SparkSession, root: str) -> DataFrame:
    return D.latest_yoy_by_group(*_fmg(spark, root))


def period_drilldown(spark: SparkSession, root: str) -> DataFrame:
    return D.period_drilldown(*_fmg(spark, root))


def period_kpis(spark: SparkSession, root: str) -> DataFrame:
    return D.period_kpis(*_fmg(spark, root), *PERIOD)


def commodity_comparison(spark: SparkSession, root: str) -> DataFrame:
    return D.commodity_comparison(*_fmg(spark, root), COMPARISON_MONTH)


def alert_distribution(spark: SparkSession, root: str) -> DataFrame:
    return D.alert_distribution(*_fmg(spark, root))


def high_inflation_periods(spark: SparkSession, root: str) -> DataFrame:
    return D.high_inflation_periods(*_fmg(spark, root))


def load_history(spark: SparkSession, root: str) -> DataFrame:
    return D.load_history(_wh(spark, root).load_log)


def time_intelligence(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return D.time_intelligence(wh.facts, wh.months)


def group_rebase(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return D.group_rebase(wh.facts, wh.months, REBASE_MONTH)


def peak_yoy(spark: SparkSession, root: str) -> DataFrame:
    return D.peak_yoy(*_fmg(spark, root), REPORT_YEAR)


def seasonal_profile(spark: SparkSession, root: str) -> DataFrame:
    return D.seasonal_profile(*_fmg(spark, root))


def sustained_inflation(spark: SparkSession, root: str) -> DataFrame:
    return D.sustained_inflation(*_fmg(spark, root))


def inflation_level_mix(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return D.inflation_level_mix(wh.facts, wh.months)


def category_rollup(spark: SparkSession, root: str) -> DataFrame:
    return D.category_rollup(*_fmg(spark, root))


def group_coverage(spark: SparkSession, root: str) -> DataFrame:
    return D.group_coverage(*_fmg(spark, root))


def reference_sql() -> dict[str, str]:
    """Job name -> SQL (DuckDB dialect) that states the job's result over the landed tables.

    The statements live as ``sql/<job>.sql`` beside the code of each job; tests compare both.
    """
    here = os.path.dirname(os.path.abspath(__file__))
    out = {}
    for path in sorted(glob.glob(os.path.join(here, "**", "sql", "*.sql"), recursive=True)):
        with open(path) as fh:
            out[os.path.basename(path)[: -len(".sql")]] = fh.read()
    return out


__all__ = [n for n in dir() if not n.startswith("_") and n not in {
    "annotations", "dt", "glob", "os", "DataFrame", "SparkSession", "F", "S", "CH", "X", "H", "L", "Q", "SA", "SM", "D", "M", "P", "R",
    "CSV", "Warehouse", "new_work_root", "ST", "T"}]
