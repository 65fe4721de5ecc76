"""Exact deduplication by Grace hashing: partition the texts until each bucket fits a hash table.

1. *Scan.* Each task runs its rows through a table of complete texts, so copies that lie in one
   input split collapse before anything is shuffled. The table is emptied whenever it is full;
   copies it has forgotten meet later. The rows are written to a spill table in the shared folder.
2. *Partition.* The texts left over are dealt into buckets by their digest, as many as it takes for
   a bucket to fit a table. Another digest bit cannot split copies of one text, so a text
   whose copies alone would fill a table is dealt by row instead, collapses piece by piece, and the
   survivors are partitioned again.
3. *Match.* Each bucket goes through an open-addressing table (a Python ``dict``) keyed by the whole
   text, so rows are equal only if every byte is.

Texts are compared after each run of ASCII white space became one space; null counts as empty.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricedex.llm.staging import Staged, schema_with, shuffle_partitions, stage

#: Bytes of text that one hash table holds.
TABLE_BYTES = 64 << 20

_TO_SPACE = bytes(32 if b in b"\t\n\x0b\x0c\r" else b for b in range(256))


def one_space(text: bytes) -> bytes:
    """``text`` with each run of ASCII white space replaced by one space."""
    text = text.translate(_TO_SPACE)
    while b"  " in text:
        text = text.replace(b"  ", b" ")
    return text


def _texts(column: pa.Array) -> list[bytes]:
    return [one_space(t or b"") for t in column.cast(pa.binary()).to_pylist()]


def _scanner(table_bytes: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 36
        table: dict[bytes, list] = {}
        held = 0
        for batch in batches:
            rows, leaders, owns, digests, sizes = [], [], [], [], []
            for text, own_id in zip(_texts(batch.column("text")), batch.column("id").to_pylist(), strict=True):
                if held > table_bytes:
                    table, held = {}, 0
                entry = table.get(text)
                new = entry is None
                if new:
                    entry = table[text] = [row, own_id]
                    held += len(text)
                least = new or (own_id is not None and (entry[1] is None or own_id < entry[1]))
                if least:
                    entry[1] = own_id
                rows.append(row)
                leaders.append(entry[0])
                owns.append(least)
                digests.append(hashlib.sha256(text).digest() if new else None)
                sizes.append(len(text))
                row += 1
            text, own = batch.column("text"), pa.array(owns, pa.bool_())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("rest"), pc.if_else(own, text, pa.scalar(None, text.type)),
                 pa.array(rows, pa.int64()), pa.array(leaders, pa.int64()), own,
                 pa.array(digests, pa.binary()), pa.array(sizes, pa.int64())],
                ["id", "rest", "text", "row", "leader", "own", "digest", "bytes"])
    return scan


def _match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each row the first row of this bucket with the same complete text."""
    table: dict[bytes, int] = {}
    for batch in batches:
        rows = batch.column("row")
        first = [table.setdefault(t, r) for t, r in zip(_texts(batch.column("text")), rows.to_pylist(), strict=True)]
        yield pa.RecordBatch.from_arrays([rows, pa.array(first, pa.int64())], ["row", "first"])


def _settle(texts: DataFrame, table_bytes: int) -> DataFrame:
    """(row, first): one common ``first`` for all rows of ``texts`` that hold the same text."""
    spark = texts.sparkSession
    total = texts.agg(F.sum("bytes")).first()[0] or 0
    buckets = max(shuffle_partitions(spark), 2 * total // table_bytes + 1)
    match = lambda df, *by: df.select("row", "text", *by).repartition(buckets, *by).select("row", "text").mapInArrow(
        _match, "row long, first long")

    heavy = stage(
        texts.groupBy("digest").agg(F.sum("bytes").alias("total"), F.max("bytes").alias("size"))
        .where((F.col("total") > table_bytes) & (F.col("size") * 4 < table_bytes))
        .select("digest", F.ceil(F.col("total") / table_bytes).alias("pieces")), "heavy-texts")
    if heavy.frame.isEmpty():
        heavy.drop()
        return match(texts, "digest")
    light = texts.join(heavy.frame, "digest", "left_anti")
    dealt = texts.join(heavy.frame, "digest").withColumn("piece", F.pmod(F.xxhash64("row"), F.col("pieces")))
    pieces = stage(match(dealt, "digest", "piece"), "pieces").frame
    survivors = texts.join(pieces.where("row = first"), "row", "left_semi")
    met = _settle(survivors, table_bytes).select(F.col("row").alias("first"), F.col("first").alias("last"))
    return match(light, "digest").unionByName(
        pieces.join(met, "first").select("row", F.col("last").alias("first")))


def find_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                table_bytes: int = TABLE_BYTES) -> tuple[Staged, DataFrame]:
    """The spill table of all rows, and what became of them.

    The spill table holds per row ``id``, ``rest`` (all columns but the text as a struct), ``row``
    (its number), ``leader`` (the first equal row of its split) and ``text``, which is left out where
    an equal row with a smaller id came before (``own`` is false). The second frame has per row:
    ``row``, ``id``, ``own``, ``keep_id``, ``keep_row``, ``group_size`` and ``digest`` (SHA-256 of the
    text compared). Of equal texts the smallest id stays, null ids last; among rows that also share
    that id, one stays. An empty table gives empty frames.
    """
    rest = [F.col(f"`{c}`") for c in docs.columns if c != text_col] or [F.lit(None).alias("none")]
    slim = docs.select(F.col(id_col).alias("id"), F.struct(*rest).alias("rest"), F.col(text_col).alias("text"))
    schema = schema_with(slim, "row long, leader long, own boolean, digest binary, bytes long")
    spill = stage(slim.mapInArrow(_scanner(table_bytes), schema), "texts")
    rows = spill.frame
    first = _settle(rows.where("row = leader"), table_bytes)

    best = F.min(F.struct(F.col("id").isNull().alias("last"), "id", "row")).alias("best")
    local = rows.groupBy("leader").agg(best, F.count("*").alias("n"), F.max("digest").alias("digest"))
    joined = stage(local.join(first, local.leader == first.row).select("leader", "first", "best", "n", "digest"),
                   "copy-leaders").frame
    group = joined.groupBy("first").agg(F.min("best").alias("keep"), F.sum("n").alias("group_size"))
    fate = stage(joined.select("leader", "first", "digest").join(group, "first").drop("first"), "copy-groups").frame
    return spill, rows.select("row", "id", "own", "leader").join(fate, "leader").select(
        "row", "id", "own", F.col("keep.id").alias("keep_id"), F.col("keep.row").alias("keep_row"), "group_size", "digest")


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                table_bytes: int = TABLE_BYTES) -> DataFrame:
    """``docs`` with one row left of each group of equal texts; columns and values as they were."""
    spill, fate = find_copies(docs, id_col, text_col, table_bytes)
    # The row that stays always carries its text: no equal row before it had a smaller id.
    losers = stage(fate.where("own and row <> keep_row").select("row"), "copies").frame
    columns = [F.col("text").alias(c) if c == text_col else F.col(f"rest.`{c}`") for c in docs.columns]
    return spill.frame.where("own").join(losers, "row", "left_anti").select(columns)
