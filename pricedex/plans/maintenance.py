"""Warehouse jobs that change tables: loads, recalculation, summary sync, housekeeping, rewrites.

Every job reads the current state of a :class:`~pricedex.sources.store.Warehouse`, computes what is new as
DataFrames and commits all tables that it changes at once, so a job that dies changes none of them. Only
the log differs: a load first commits its rows as ``PARTIAL`` and closes them in its last commit, so a dead load
can be told by the rows it left open. Jobs return a DataFrame that describes what they did.
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricedex.functions import scalars as S
from pricedex.operators import changes as CH
from pricedex.operators import exports as X
from pricedex.operators import layout
from pricedex.operators import loading as L
from pricedex.operators import summary as SM
from pricedex.operators.numbering import number_rows
from pricedex.plans import reports as R
from pricedex.sources import csv_exports as CSV
from pricedex.sources.store import Warehouse

FACT_COLUMNS = CH.FACT_COLUMNS
LOG_COLUMNS = ["log_id", "load_type", "rows_inserted", "rows_updated", "status", "started_at",
               "completed_at", "error_message"]


class LateLines(RuntimeError):
    """Raised when lines land for a delivery whose batch has already run without them."""


def unloaded_lines(wh: Warehouse, lines: DataFrame, extents: DataFrame | None = None) -> DataFrame:
    """The lines of deliveries that no earlier load ran. ``extents`` are those of ``lines``, if known.

    Lines of a delivery that ran before are dropped as a replay if they are the same ones. A part of it
    that was missing then raises :class:`LateLines`: its batch is closed, and dropping it would lose data.
    """
    done = wh.table("cpi_deliveries")
    if done.isEmpty():
        return lines
    extents = L.delivery_extents(lines) if extents is None else extents
    then = done.select(*X.DELIVERY, *[F.col(c).alias(f"old_{c}") for c in L.EXTENT])
    changed = [F.col(c) != F.col(f"old_{c}") for c in L.EXTENT]
    late = extents.join(then, X.DELIVERY).filter(changed[0] | changed[1] | changed[2]).first()
    if late is not None:
        raise LateLines(f"{late.file_name} landed at {late.landed_at} was loaded with {late.old_line_count} lines from {late.old_first_line} "
                        f"to {late.old_last_line}, and now has {late.line_count} from {late.first_line} to {late.last_line}")
    return lines.join(done.select(*X.DELIVERY), X.DELIVERY, "left_anti")


def open_log(wh: Warehouse, batches: DataFrame, load_type: str, now: dt.datetime) -> str:
    """Log runs that begin as ``PARTIAL``; ``batches`` has their ``log_id``. Returns the folder to close."""
    zero = F.lit(0).cast("long")
    return wh.append("cpi_load_log", batches.select(
        "log_id", F.lit(load_type).alias("load_type"), zero.alias("rows_inserted"), zero.alias("rows_updated"), F.lit("PARTIAL").alias("status"),
        F.lit(now).alias("started_at"), F.lit(None).alias("completed_at"), F.lit(None).alias("error_message")))


def close_log(wh: Warehouse, opened: str, results: DataFrame, load_type: str, now: dt.datetime, begun: float) -> None:
    """Replace the rows of :func:`open_log` by ``results`` (log_id, status, rows_inserted, rows_updated). The end time is
    the start time and what has passed since ``begun`` on the monotonic clock."""
    wh.append("cpi_load_log", results.select(
        "log_id", F.lit(load_type).alias("load_type"), "rows_inserted", "rows_updated", "status", F.lit(now).alias("started_at"),
        F.lit(now + dt.timedelta(seconds=time.monotonic() - begun)).alias("completed_at"),
        F.when(F.col("status") == L.FAILED, F.lit(L.LOAD_ERROR)).alias("error_message")), instead_of=opened)


def next_log_id(wh: Warehouse) -> int:
    """The first unused log id; those of dead loads count as used."""
    return (wh.load_log.agg(F.max("log_id").alias("top")).first()["top"] or 0) + 1


def load_exports(wh: Warehouse, lines: DataFrame, now: dt.datetime, load_type: str = "FULL",
                 stop_at_failure: bool = False) -> DataFrame:
    """Load every delivery of ``lines`` as one all-or-nothing batch each, in arrival order.

    First the log gets a ``PARTIAL`` row per delivery. Then every delivery's outcome is settled
    (see :mod:`pricedex.operators.loading`). One commit adds the new parseable months, the inserted facts with their
    batch id and NULL changes, their summary rows and the ledger's rows, and closes the log rows.
    Deliveries that an earlier load ran, successfully or not, are left out, so a rerun inserts nothing.
    With ``stop_at_failure`` nothing after the first failed delivery runs. The failure is logged but stays out
    of the ledger, so the next load tries that delivery again.
    Returns one row per delivery that ran: file_name, landed_at, batch_id, status, rows_inserted.
    """
    begun = time.monotonic()
    extents = L.delivery_extents(lines).checkpoint(eager=True)
    lines = unloaded_lines(wh, lines, extents)
    order = L.delivery_order(unloaded_lines(wh, extents, extents)).checkpoint(eager=True)
    log0 = next_log_id(wh)
    batch_id = (F.lit(log0) + F.col("seq") - 1).alias("batch_id")
    if order.isEmpty():
        return order.select(*X.DELIVERY, batch_id, F.lit("").alias("status"), F.lit(0).cast("long").alias("rows_inserted"))
    opened = open_log(wh, order.select(batch_id.alias("log_id")), load_type, now)

    facts, months = wh.facts, wh.months
    runs, inserts = L.plan_loads(lines, wh.groups, L.held_keys(facts, months), order)
    if stop_at_failure:
        runs, inserts = L.until_failure(runs, inserts)
    runs = runs.select(*X.DELIVERY, batch_id, "status", "rows_inserted").checkpoint(eager=True)
    base = facts.agg(F.max("record_id").alias("top")).first()["top"] or 0
    with wh.transaction():
        months = wh.publish("cpi_months", X.date_dim_extend(months, lines))
        # Facts, log and ledger only gain rows, so only the new rows are written.
        added = wh.append("cpi_facts", L.fact_rows(inserts, months, log0, base, now), sort_within=["group_id", "date_id"])
        upsert_summary(wh, wh.spark.read.parquet(added), now)
        closed = runs.filter(F.col("status") != L.FAILED) if stop_at_failure else runs
        wh.append("cpi_deliveries", closed.join(extents, X.DELIVERY))
        close_log(wh, opened, runs.select(F.col("batch_id").alias("log_id"), "status", "rows_inserted", F.lit(0).alias("rows_updated")), load_type, now, begun)
    return runs


def recalculate(wh: Warehouse) -> DataFrame:
    """Recompute every fact's changes from the index values and publish the facts; summary untouched."""
    return wh.publish("cpi_facts", CH.recalculate_changes(wh.facts), sort_within=["group_id", "date_id"])


def upsert_summary(wh: Warehouse, incoming: DataFrame, now: dt.datetime) -> None:
    """Upsert fact rows into the summary, rewriting only the parts of it that hold their groups."""
    wh.rewrite_parts("cpi_summary", "group_id", lambda rows: SM.upsert(rows, incoming, now), touched=incoming)


def refresh_summary(wh: Warehouse, now: dt.datetime) -> DataFrame:
    return wh.publish("cpi_summary", SM.backfill(wh.summary, wh.facts, now))


def sync_summary(wh: Warehouse, now: dt.datetime) -> DataFrame:
    return wh.publish("cpi_summary", SM.sync_batch(wh.summary, wh.facts, wh.load_log, now))


def renew_facts(wh: Warehouse, facts: DataFrame, now: dt.datetime) -> DataFrame:
    """Replace the facts by ``facts`` with recalculated changes, bring them all into the summary, and return them."""
    with wh.transaction():
        stored = wh.publish("cpi_facts", CH.recalculate_changes(facts), sort_within=["group_id", "date_id"])
        wh.publish("cpi_summary", SM.backfill(wh.summary, stored, now))
    return stored


def apply_revisions(wh: Warehouse, lines: DataFrame, now: dt.datetime) -> DataFrame:
    """Bring loaded facts to the value that was published last, recalculate all changes and sync the summary.

    No fact is added or removed. A second run over the same lines finds nothing to revise. The run is logged as an
    ``INCREMENTAL`` load of its own. Returns one row per revised fact: record_id, date_id, group_id, old_index, new_index,
    mom_change, yoy_change.
    """
    begun, log_id = time.monotonic(), next_log_id(wh)
    opened = open_log(wh, wh.spark.range(log_id, log_id + 1).withColumnRenamed("id", "log_id"), "INCREMENTAL", now)
    facts = wh.facts
    valid = X.loadable_lines(lines, wh.groups).filter(~F.col("overflow"))
    latest = X.attach_date_id(X.latest_values(valid, lines, ["full_date", "group_id"]), wh.months)
    revised = facts.join(latest.select("date_id", "group_id", F.col("index_value").alias("new_index")), ["date_id", "group_id"]).filter(
        ~F.col("index_value").eqNullSafe(F.col("new_index"))).select("record_id", F.col("index_value").alias("old_index"), "new_index").checkpoint(eager=True)
    corrected = facts.join(revised.select("record_id", "new_index"), "record_id", "left").withColumn("index_value", F.coalesce("new_index", "index_value"))
    with wh.transaction():
        stored = renew_facts(wh, corrected, now)
        result = wh.spark.createDataFrame([(log_id, "SUCCESS", 0, revised.count())], "log_id long, status string, rows_inserted long, rows_updated long")
        close_log(wh, opened, result, "INCREMENTAL", now, begun)
    return stored.join(revised, "record_id").select("record_id", "date_id", "group_id", "old_index", "new_index", "mom_change", "yoy_change")


def new_alerts(wh: Warehouse, now: dt.datetime, threshold: float = S.ALERT_THRESHOLD) -> DataFrame:
    """Recalculate all changes and find the months above the threshold that the stored changes did not show yet.

    The new alerts go to ``cpi_new_alerts``, from where a notifier sends them, in the same commit as the recalculated
    changes that later runs compare with. So a run that dies leaves both undone and the next one finds its alerts again,
    while no finished run's alert is ever found twice. Returns this run's alerts.
    """
    facts = wh.facts
    with wh.transaction():
        stored = wh.publish("cpi_facts", CH.recalculate_changes(facts), sort_within=["group_id", "date_id"])
        earlier = facts.select("record_id", F.col("yoy_change").alias("earlier_yoy")).filter(F.coalesce(F.col("earlier_yoy") <= threshold, F.lit(True)))
        alerts = stored.filter(F.col("yoy_change") > threshold).join(earlier, "record_id")
        alerts = alerts.join(F.broadcast(wh.months.select("date_id", "full_date")), "date_id").join(wh.groups.select("group_id", "group_name"), "group_id")
        added = wh.append("cpi_new_alerts", alerts.withColumn("found_at", F.lit(now)))
    return wh.spark.read.parquet(added).select("record_id", "full_date", "group_id", "group_name", "yoy_change", "earlier_yoy")


def withdraw_load(wh: Warehouse, log_id: int | None, now: dt.datetime) -> DataFrame:
    """Take back load ``log_id`` and whatever loads that died left behind, as if only the other loads had run.

    Only facts of other ``SUCCESS`` loads stay; their changes are recalculated. Summary rows go with the last fact of their
    key. The log rows of the withdrawn load and of unfinished ones are closed as ``FAILED``. All that is one commit; no load
    may be running. A second run for the same load finds nothing left to do. Returns the remaining facts.
    """
    log, facts = wh.load_log, wh.facts
    withdrawn = F.col("log_id").eqNullSafe(F.lit(log_id))
    valid = log.filter((F.col("status") == "SUCCESS") & ~withdrawn).select(F.col("log_id").alias("batch_id")).distinct()
    remaining, removed = facts.join(valid, "batch_id", "left_semi"), facts.join(valid, "batch_id", "left_anti")
    closing = (withdrawn & (F.col("status") == "SUCCESS")) | F.col("status").isNull() | (F.col("status") == "PARTIAL")
    if removed.isEmpty() and log.filter(closing).isEmpty():
        return facts
    gone = removed.select(*SM.KEY).distinct().join(remaining.select(*SM.KEY), SM.KEY, "left_anti")
    with wh.transaction():
        wh.publish("cpi_summary", wh.summary.join(gone, SM.KEY, "left_anti"))
        stored = renew_facts(wh, remaining, now)
        wh.publish("cpi_load_log", log.withColumns({
            "status": F.when(closing, F.lit(L.FAILED)).otherwise(F.col("status")),
            "completed_at": F.when(closing, F.lit(now)).otherwise(F.col("completed_at"))}))
    return stored


def last_successful_load(wh: Warehouse) -> int | None:
    return wh.load_log.filter(F.col("status") == "SUCCESS").agg(F.max("log_id").alias("top")).first()["top"]


def refresh_from_csv(wh: Warehouse, now: dt.datetime) -> DataFrame:
    """The monthly cycle from landed raw CSV files to the report: stage, load, recalculate, sync, classify.

    Each step commits what it did, and each finds out by itself what is left to do. So a cycle that died is simply
    run again: files already loaded are left out, a load that died left nothing but its open log rows. Facts are
    stored clustered by group and month. Returns the report, one row per fact with a known month and group.
    """
    lines = wh.publish("cpi_csv_lines", CSV.parse_csv_files(wh.csv_files))
    load_exports(wh, lines, now)
    with wh.transaction():
        facts = wh.publish("cpi_facts", clustered(wh, CH.recalculate_changes(wh.facts)))
        wh.publish("cpi_summary", SM.backfill(wh.summary, facts, now))
    return R.monthly_summary(facts, wh.months, wh.groups)


def purge_old_logs(wh: Warehouse, now: dt.datetime, months_kept: int = 6) -> DataFrame:
    """Drop log rows completed before ``now`` minus ``months_kept`` months that no fact refers to."""
    log = wh.load_log
    referenced = wh.facts.select(F.col("batch_id").alias("log_id")).filter(F.col("log_id").isNotNull()).distinct()
    old = log.filter(F.col("completed_at") < _months_before(now, months_kept))
    purged = old.join(referenced, "log_id", "left_anti").select("log_id")
    return wh.publish("cpi_load_log", log.join(purged, "log_id", "left_anti").select(*LOG_COLUMNS))


def _months_before(now: dt.datetime, k: int) -> F.Column:
    """``now`` minus k calendar months in UTC, same time of day, day clipped to the month's end."""
    utc = now.astimezone(dt.timezone.utc) if now.tzinfo else now.replace(tzinfo=dt.timezone.utc)
    m = utc.year * 12 + utc.month - 1 - k
    year, month = divmod(m, 12)
    month += 1
    last_day = (dt.date(year + month // 12, month % 12 + 1, 1) - dt.timedelta(days=1)).day
    return F.lit(utc.replace(year=year, month=month, day=min(utc.day, last_day))).cast("timestamp")


def delete_observation(wh: Warehouse, date_id: int, group_id: int) -> DataFrame:
    """Remove one (month, group) from facts and summary, and the month when nothing refers to it."""
    key = (F.col("date_id") == date_id) & (F.col("group_id") == group_id)
    before = {n: wh.table(n).count() for n in ("cpi_facts", "cpi_summary", "cpi_months")}
    of_month = F.col("date_id") == date_id
    with wh.transaction():
        facts = wh.publish("cpi_facts", wh.facts.filter(~F.coalesce(key, F.lit(False))))
        summary = wh.publish("cpi_summary", wh.summary.filter(~F.coalesce(key, F.lit(False))))
        if facts.filter(of_month).isEmpty() and summary.filter(of_month).isEmpty():
            wh.publish("cpi_months", wh.months.filter(~F.coalesce(of_month, F.lit(False))))
    after = {"cpi_facts": facts.count(), "cpi_summary": summary.count(), "cpi_months": wh.months.count()}
    rows = [(n, before[n], after[n]) for n in ("cpi_facts", "cpi_summary", "cpi_months")]
    return wh.spark.createDataFrame(rows, "table_name string, rows_before long, rows_after long")


NEGATIVE, DUPLICATE, UNKNOWN = "Index value cannot be negative", "duplicate key", "unknown reference"


def append_facts(wh: Warehouse, rows: DataFrame, now: dt.datetime) -> DataFrame:
    """Insert hand-keyed facts (batch_id, date_id, group_id, index_value) all-or-nothing.

    Each row gets the first reason it is refused; when any row is refused no table changes,
    otherwise the rows are appended with NULL changes and upserted into the summary.
    """
    facts = wh.facts
    rows = rows.select(
        F.col("batch_id").cast("long"), F.col("date_id").cast("long"), F.col("group_id").cast("long"),
        F.col("index_value").cast(S.INDEX_TYPE_NAME),
    )
    key = ["date_id", "group_id"]
    in_input = rows.groupBy(*key).agg(F.count(F.lit(1)).alias("_n_in"))
    # The input is typed by hand, so it is small: the facts are only looked through for its keys.
    asked = rows.select(*key).distinct()
    in_facts = facts.select(*key).join(asked, key, "left_semi").distinct().withColumn("_in_facts", F.lit(True))

    def has(parent: DataFrame, pcol: str, col: str, flag: str) -> DataFrame:
        return parent.select(F.col(pcol).alias(col)).distinct().withColumn(flag, F.lit(True))

    judged = (
        rows.join(in_input, key, "left")
        .join(in_facts, key, "left")
        .join(has(wh.months, "date_id", "date_id", "_m"), "date_id", "left")
        .join(has(wh.groups, "group_id", "group_id", "_g"), "group_id", "left")
        .join(has(wh.load_log, "log_id", "batch_id", "_b"), "batch_id", "left")
    )
    reason = (
        F.when(F.col("index_value") < 0, F.lit(NEGATIVE))
        .when(F.col("_in_facts").isNotNull() | (F.col("_n_in") >= 2), F.lit(DUPLICATE))
        .when(F.col("_m").isNull() | F.col("_g").isNull() | F.col("_b").isNull(), F.lit(UNKNOWN))
    )
    judged = judged.withColumn("reason", reason).checkpoint(eager=True)
    accepted = judged.filter(F.col("reason").isNotNull()).isEmpty()
    if accepted:
        top = facts.agg(F.max("record_id").alias("top")).first()["top"] or 0
        numbered = number_rows(judged, [F.col("date_id"), F.col("group_id")], "record_id", start=top + 1)
        new = numbered.select(
            "record_id", "batch_id", "date_id", "group_id", "index_value",
            F.lit(None).cast(S.CHANGE_TYPE_NAME).alias("mom_change"),
            F.lit(None).cast(S.CHANGE_TYPE_NAME).alias("yoy_change"),
            F.lit(now).alias("load_timestamp"),
        ).checkpoint(eager=True)
        with wh.transaction():
            wh.append("cpi_facts", new.select(*FACT_COLUMNS), sort_within=["group_id", "date_id"])
            upsert_summary(wh, new, now)
    return judged.select("date_id", "group_id", "index_value", F.lit(accepted).alias("accepted"), "reason")


#: Fewest files of a clustered fact table: eight bands of groups by eight bands of months.
CLUSTER_FILES = 64


def clustered(wh: Warehouse, facts: DataFrame, files: int | None = None) -> DataFrame:
    """``facts`` dealt over files that each hold a narrow band of groups and of months, so that Parquet min/max statistics
    let a read of one group, of one month or of a month range of one group skip most of them."""
    n = files or max(CLUSTER_FILES, int(wh.spark.conf.get("spark.sql.shuffle.partitions")))
    return layout.interleaved(facts, "group_id", "date_id", n)


def cluster_facts(wh: Warehouse, files: int | None = None) -> DataFrame:
    """Rewrite the facts clustered by group and month."""
    return wh.publish("cpi_facts", clustered(wh, wh.facts, files))


def rebuild_from_exports(wh: Warehouse, now: dt.datetime) -> DataFrame:
    """Replay every delivery into an empty warehouse (``wh`` must start facts, summary, log and
    months empty), then recalculate changes. Returns the rebuilt facts with their months."""
    load_exports(wh, wh.export_lines, now)
    facts = recalculate(wh)
    refresh_summary(wh, now)
    return facts.join(F.broadcast(wh.months.select("date_id", "full_date")), "date_id").select(
        "full_date", "group_id", "index_value", "mom_change", "yoy_change"
    )


def stage_csv(wh: Warehouse, source_system: str, now: dt.datetime) -> DataFrame:
    """Replace the staging table with the parsed rows of the landed CSV files.

    The staged text is kept whole; values longer than the declared lengths are counted per
    column into ``cpi_staging_checks``, published with the staging table, for the loader's
    monitoring rather than cut or dropped.
    """
    with wh.transaction():
        staged = wh.publish("cpi_staging", CSV.staged_rows(wh.csv_files, source_system, now))
        wh.publish("cpi_staging_checks", CSV.staging_length_violations(staged))
    return staged


def quarantine_rejects(wh: Warehouse, label: str = S.CHOSEN_LABEL) -> DataFrame:
    """Write the chosen series' lines that the load rules drop, with their reasons, to quarantine."""
    return wh.publish("cpi_quarantine", X.rejected_lines(wh.export_lines, wh.groups, label))
