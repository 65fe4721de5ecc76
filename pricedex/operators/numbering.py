"""Consecutive numbering of a distributed relation in a given order, without a single-task window.

``row_number()`` over an unpartitioned window moves every row into one task. Here the rows are
range-partitioned by the order instead, each partition is numbered locally, and a partition's
offset is the number of rows in the partitions before it. Running totals work alike. Only one count per partition travels
to the driver, so the work stays spread over the cluster however many rows there are. The
range-partitioned rows are checkpointed first, so a recomputation after a lost executor sees
the same partitions and hands out the same numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricedex.sources.store import checkpoint_root

_PART = "_part"


def _ranged(df: DataFrame, order: list[str | Column], partitions: int | None = None) -> DataFrame:
    """``df`` dealt over partitions by ranges of ``order``, with the partition's number, and checkpointed."""
    checkpoint_root(df.sparkSession)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(n, *order).withColumn(_PART, F.spark_partition_id()).checkpoint(eager=True)


def _with_offsets(ranged: DataFrame, amount: Column) -> DataFrame:
    """``ranged`` with the sum of the aggregate ``amount`` over the partitions before each row's own."""
    offsets, running = [], 0
    for row in sorted(ranged.groupBy(_PART).agg(amount.alias("_n")).collect(), key=lambda r: r[_PART]):
        offsets.append((row[_PART], running))
        running += row["_n"]
    offset_df = ranged.sparkSession.createDataFrame(offsets or [(0, 0)], f"{_PART} int, _offset long")
    return ranged.join(F.broadcast(offset_df), _PART)


def running_total(df: DataFrame, order: list[str | Column], value: Column, name: str) -> DataFrame:
    """``df`` with column ``name``, the sum of the whole number ``value`` over all rows up to this one in
    ``order``, which should tell all rows apart."""
    ranged = _with_offsets(_ranged(df.withColumn("_value", value), order), F.sum("_value"))
    local = F.sum("_value").over(Window.partitionBy(_PART).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
    return ranged.withColumn(name, (F.col("_offset") + local).cast("long")).drop(_PART, "_offset", "_value")


def number_rows(df: DataFrame, order: list[str | Column], name: str, start: int | Column = 1,
                partitions: int | None = None) -> DataFrame:
    """``df`` with column ``name`` = start, start+1, ... following ``order`` (ties broken arbitrarily
    but stably once checkpointed). ``start`` may be a column of a one-row relation's value."""
    ranged = _with_offsets(_ranged(df, order, partitions), F.count(F.lit(1)))
    local = F.row_number().over(Window.partitionBy(_PART).orderBy(*order))
    base = start if isinstance(start, Column) else F.lit(start)
    return (
        ranged.withColumn(name, (base + F.col("_offset") + local - 1).cast("long"))
        .drop(_PART, "_offset")
    )
