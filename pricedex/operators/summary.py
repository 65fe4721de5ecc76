"""The summary copy of the facts: upserts by (month, group) and the drift between the two tables.

An upsert is a full outer join of the current summary with the incoming fact rows on the key,
which Spark runs as one sort-merge (or, when the incoming rows are few and measured small,
broadcast) join; the new summary is the incoming row where there is one and the old row
otherwise.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY = ["date_id", "group_id"]
MEASURES = ["index_value", "mom_change", "yoy_change"]
SUMMARY_COLUMNS = [*KEY, *MEASURES, "last_updated"]


def upsert(summary: DataFrame, incoming: DataFrame, now: dt.datetime) -> DataFrame:
    """Summary with every incoming (date_id, group_id) row written over, stamped ``now``.

    ``incoming`` carries the key and the measures, at most one row per key.
    """
    new = incoming.filter(F.col("date_id").isNotNull() & F.col("group_id").isNotNull()).select(
        *KEY, *[F.col(m).alias(f"_new_{m}") for m in MEASURES], F.lit(True).alias("_hit")
    )
    merged = summary.join(new, KEY, "full_outer")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    return merged.select(
        *KEY,
        *[F.when(hit, F.col(f"_new_{m}")).otherwise(F.col(m)).alias(m) for m in MEASURES],
        F.when(hit, F.lit(now)).otherwise(F.col("last_updated")).alias("last_updated"),
    )


def backfill(summary: DataFrame, facts: DataFrame, now: dt.datetime) -> DataFrame:
    """Upsert the whole fact table into the summary."""
    return upsert(summary, facts.select(*KEY, *MEASURES), now)


def sync_batch(summary: DataFrame, facts: DataFrame, log: DataFrame, now: dt.datetime) -> DataFrame:
    """Upsert the facts of the latest successful load batch, as the insert trigger did."""
    latest = log.filter(F.col("status") == "SUCCESS").agg(F.max("log_id").alias("batch_id"))
    batch = facts.join(F.broadcast(latest), "batch_id", "left_semi")
    return upsert(summary, batch.select(*KEY, *MEASURES), now)


def _differs(a: str, b: str) -> Column:
    return ~F.col(a).eqNullSafe(F.col(b))


def drift(facts: DataFrame, summary: DataFrame) -> DataFrame:
    """Keys missing from the summary, only in the summary, or holding other measures."""
    f = facts.filter(F.col("date_id").isNotNull() & F.col("group_id").isNotNull()).select(
        *KEY, *[F.col(m).alias(f"f_{m}") for m in MEASURES], F.lit(True).alias("_f")
    )
    s = summary.select(*KEY, *[F.col(m).alias(f"s_{m}") for m in MEASURES], F.lit(True).alias("_s"))
    both = f.join(s, KEY, "full_outer")
    mismatch = _differs("f_index_value", "s_index_value") | _differs("f_mom_change", "s_mom_change") | _differs(
        "f_yoy_change", "s_yoy_change"
    )
    kind = (
        F.when(F.col("_s").isNull(), F.lit("missing"))
        .when(F.col("_f").isNull(), F.lit("extra"))
        .when(mismatch, F.lit("mismatch"))
    )
    return (
        both.withColumn("kind", kind)
        .filter(F.col("kind").isNotNull())
        .select(*KEY, "kind", F.col("f_index_value").alias("fact_index"), F.col("s_index_value").alias("summary_index"))
    )
