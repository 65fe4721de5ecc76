"""Best-fit packing of tokenised documents into training sequences of fixed capacity.

Every document goes into the sequence whose gap it leaves smallest, longest documents first. Done one by
one, that would be a loop over the corpus. Here it runs in bulk-synchronous steps:

1. Documents are sorted by length, and each gets its rank among those of its length. The ranks come from
   counts per task, so no task holds a whole length, however common it is.
2. In each step, all documents of one length look for the next larger gap (the successor). If more documents
   want a gap than there are sequences with it, the lowest ranks get it and the others go on to the next
   gap, or open new sequences. The gaps are updated, and the next length follows.
3. A step is a few moves "ranks a to b go to sequences c to d at this offset", since documents of one
   length are alike and so are sequences with one gap. Every document joins the move that holds its rank.

There are at most ``capacity`` lengths and gaps, so the moves depend on them and not on the number of
documents. Only documents longer than the capacity are cut.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricedex.llm.staging import schema_with, stage
from pricedex.llm.tokens import read_tokenizer, word_tokens

CAPACITY = 4096

Move = tuple[int, int, int, int, int, int]


def _cutter(tokenizer, end: int, capacity: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, last = word_tokens(tokenizer.value), end.to_bytes(4, "little")
        part = TaskContext.get().partitionId()
        ranks: dict[int, int] = defaultdict(int)
        for batch in batches:
            of, rows = [], []
            for i, text in enumerate(batch.column("text").cast(pa.binary())):
                ids = words.encode(text.as_py(), last)
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    own = ids[at:at + 4 * capacity]
                    length = len(own) // 4
                    of.append(i)
                    rows.append((piece, at // 4, length, zlib.crc32(own), part, ranks[length]))
                    ranks[length] += 1
            columns = [pa.array(c, pa.int64()) for c in zip(*rows, strict=True)] or [pa.array([], pa.int64())] * 6
            yield pa.RecordBatch.from_arrays([batch.column("doc").take(pa.array(of, pa.int64())), *columns],
                                             ["doc", "piece", "start", "length", "ids_crc32", "part", "place"])
    return run


def plan_moves(counts: dict[int, int], capacity: int) -> tuple[list[Move], int]:
    """Moves (length, first rank, end rank, first sequence, documents per sequence, offset) that place
    ``counts[length]`` documents of each length by best fit, and the number of sequences opened."""
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # gap -> runs (first sequence, how many)
    sizes: list[int] = []                                       # gaps with runs, ascending
    moves: list[Move] = []
    opened = 0

    def put(gap: int, first: int, count: int) -> None:
        if gap and count:
            if not gaps[gap]:
                insort(sizes, gap)
            gaps[gap].append((first, count))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            k = bisect_left(sizes, length)
            if k < len(sizes):
                gap = sizes[k]
                first, count = gaps[gap].pop()
                if not gaps[gap]:
                    sizes.pop(k)
            else:
                gap, first = capacity, opened
                count = -(-left // (capacity // length))
                opened += count
            each = gap // length
            full = min(count, left // each)
            if full:
                moves.append((length, rank, rank + full * each, first, each, capacity - gap))
                put(gap - each * length, first, full)
                rank, left = rank + full * each, left - full * each
            if full < count and left:  # fewer documents than one more sequence could take
                moves.append((length, rank, rank + left, first + full, left, capacity - gap))
                put(gap - left * length, first + full, 1)
                full, left = full + 1, 0
            put(gap, first + full, count - full)
    return moves, opened


def pack(docs: DataFrame, tokenizer: str, end: int, text_col: str = "text", capacity: int = CAPACITY) -> DataFrame:
    """One row per piece: ``doc`` (all other columns as a struct), ``piece`` (from 0), ``start`` (ids of the
    document before it), ``length``, ``ids_crc32``, ``sequence_id`` and ``offset`` in the sequence.

    ``tokenizer`` is the path of a tokenizer file; ``end`` follows each document's ids. Null and empty texts have
    just that one id. Repeated rows are packed each for itself. No document gives no row.
    """
    spark = docs.sparkSession
    rest = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text_col] or [F.lit(None).alias("none")])
    slim = docs.select(rest.alias("doc"), F.col(text_col).alias("text"))
    schema = schema_with(slim.select("doc"), "piece long, start long, length long, ids_crc32 long, part long, place long")
    shared = spark.sparkContext.broadcast(read_tokenizer(tokenizer))
    pieces = stage(slim.mapInArrow(_cutter(shared, end, capacity), schema), "pieces").frame

    per_part = pieces.groupBy("length", "part").count()
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = per_part.select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("base"))
    counts = {r.length: r.n for r in per_part.groupBy("length").agg(F.sum("count").alias("n")).collect()}  # at most `capacity` rows
    moves, _ = plan_moves(counts, capacity)
    plan = spark.createDataFrame(moves, "length long, low long, high long, first long, each long, at long")

    ranked = pieces.join(bases, ["length", "part"]).withColumn("rank", F.col("base") + F.col("place")).drop("base", "part", "place")
    step = F.col("rank") - F.col("low")
    return (ranked.join(F.broadcast(plan), "length").where("rank >= low and rank < high")
            .select("doc", F.col("piece").cast("int").alias("piece"), "start", "length", "ids_crc32",
                    (F.col("first") + F.floor(step / F.col("each"))).cast("long").alias("sequence_id"),
                    (F.col("at") + step % F.col("each") * F.col("length")).alias("offset")))
