"""Continuous refresh: landed export lines read as a stream, loaded delivery by delivery.

Each micro-batch of new lines goes through the same all-or-nothing batch loader as the batch
job (:func:`pricedex.plans.maintenance.load_exports`), which settles the deliveries of the
micro-batch in arrival order against everything loaded before. Then changes are recalculated
and the summary refreshed, so the summary equals the facts after each refresh. Both tables are stored by parts
of their groups. The first refresh rewrites all parts, later ones only those that received rows. No delivery is too late: the loader accepts
any month whose key is still new, so no watermark drops lines.

Restarts: Structured Streaming's checkpoint records which source files each micro-batch took,
so a restart neither skips nor re-reads a file. A micro-batch that is replayed after a crash
between publishing tables and committing its offsets is made harmless by the delivery ledger
(``cpi_deliveries``): deliveries already recorded there are dropped before loading, and any
key they inserted is held anyway. If a part of a recorded delivery lands only later, the refresh stops
with an error instead of dropping it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pricedex.operators import changes as CH
from pricedex.operators import exports as X
from pricedex.operators import summary as SM
from pricedex.plans import maintenance as M
from pricedex.sources import tables as T
from pricedex.sources.store import Warehouse


class FailedDeliveries(RuntimeError):
    """Raised by a strict refresh when a delivery's batch failed."""


def _recalculate_touched(wh: Warehouse, now: dt.datetime) -> None:
    """Bring changes and summary up to date with every loaded batch, in one commit.

    Facts are stored by parts of their groups once their changes are recalculated, and loads append to them outside the
    parts. So the first refresh recalculates every group, whose landed changes may be stale, and later ones
    only the parts that received rows. A refresh that dies before its commit is redone on the replayed micro-batch.
    """
    with wh.transaction():
        redone = wh.rewrite_parts("cpi_facts", "group_id", CH.recalculate_changes, sort_within=["group_id", "date_id"])
        if redone is not None:
            M.upsert_summary(wh, redone, now)


def refresh_batch(wh: Warehouse, lines: DataFrame, now: dt.datetime, strict: bool = False) -> DataFrame | None:
    """Load the new deliveries among ``lines``, recalculate changes and refresh the summary.

    With ``strict`` a failed delivery raises after it is logged, and no later delivery is loaded. A restart tries
    it again and raises again, until the delivery loads or a refresh that isn't strict closes it as failed.
    Returns the delivery runs, or None when every delivery of ``lines`` was loaded before.
    """
    runs = M.load_exports(wh, lines, now, load_type="INCREMENTAL", stop_at_failure=strict)
    _recalculate_touched(wh, now)
    if runs.isEmpty():
        return None
    if strict:
        failed = runs.filter(F.col("status") == "FAILED").select(*X.DELIVERY).first()
        if failed:
            raise FailedDeliveries(f"{failed.file_name} landed at {failed.landed_at} failed to load")
    return runs


def start_refresh(wh: Warehouse, source: str, checkpoint_location: str, now: dt.datetime,
                  files_per_trigger: int | None = None, available_now: bool = True,
                  strict: bool = False) -> StreamingQuery:
    """Start the stream over the export lines landing in ``source``, a Parquet file or a folder of them.

    A micro-batch takes every file there is, so a delivery spread over several files is loaded as a whole.
    ``files_per_trigger`` limits that, for folders where no delivery spans files.
    """
    reader = wh.spark.readStream.schema(T.EXPORT_LINES)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    # A stream takes a single file only by a pattern, so the last letter is written as one.
    stream = reader.parquet(f"{source[:-1]}[{source[-1]}]")

    def handle(batch: DataFrame, batch_id: int) -> None:
        refresh_batch(wh, batch, now, strict=strict)

    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint_location)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_facts(wh: Warehouse) -> DataFrame:
    """The facts after the refreshes, with the month of each."""
    return wh.facts.join(F.broadcast(wh.months.select("date_id", "full_date")), "date_id").select(
        "full_date", "group_id", "index_value", "mom_change", "yoy_change"
    )
