"""Token archives: all token ids of a corpus in shard files that stay searchable while compressed.

A shard holds its ids as a *wavelet matrix*: one plane of bits per binary digit of an id, the
highest first. Before each next plane, the ids with a 0 in the last one move to the front, with their order
kept. Together with a count of ones at every 512th bit, that takes hardly more room than the bits of the ids
and answers three questions without unpacking: which id stands at a place (``access``), how often an id
occurs before a place (``rank``), and where its n-th occurrence is (``select``).

``write_corpus`` range-sorts the documents by id and writes the shards from the tasks to the shared folder.
The catalogue it returns has one row per shard, in order. A file counts only if the catalogue names it, so
a task that ran twice does no harm.

File format, little-endian: magic ``WVMX``; unsigned 32-bit number of planes, 64-bit numbers of tokens and
documents; the documents' lengths as 32-bit and ids as length-prefixed UTF-8 JSON; then per plane the bits
(most significant first) and the counts of ones as 32-bit integers.
"""

from __future__ import annotations

import json
import struct
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricedex.llm.staging import new_file_folder, open_folder, shuffle_partitions, stage
from pricedex.llm.tokens import read_tokenizer, word_tokens

#: Tokens per shard, about; a document is never split.
SHARD_TOKENS = 4 << 20

_BLOCK = 512
_HEAD = struct.Struct("<4sIQQQ")


class WaveletMatrix:
    """Rank and select over a sequence of unsigned integers."""

    def __init__(self, size: int, planes: list[tuple[np.ndarray, np.ndarray]]):
        self.size, self.planes = size, planes
        self.zeros = [size - self._ones(i, size) for i in range(len(planes))]

    @classmethod
    def build(cls, ids: np.ndarray, digits: int | None = None) -> WaveletMatrix:
        digits = digits or max(1, int(ids.max(initial=0)).bit_length())
        planes, size = [], len(ids)
        ids = ids.astype(np.uint16) if digits <= 16 else ids
        for shift in range(digits - 1, -1, -1):
            bits = (ids & ids.dtype.type(1 << shift)) != 0
            packed = np.packbits(bits)
            padded = np.zeros(-(-len(ids) // _BLOCK) * _BLOCK // 8, np.uint8)
            padded[:len(packed)] = packed
            counts = np.bitwise_count(padded.view(np.uint64)).reshape(-1, 8).sum(1, dtype=np.uint32)
            planes.append((packed, np.concatenate([[0], np.cumsum(counts)]).astype(np.uint32)))
            ids = np.concatenate([ids.compress(~bits), ids.compress(bits)])
        return cls(size, planes)

    def _ones(self, plane: int, end: int) -> int:
        """Ones among the first ``end`` bits of a plane."""
        bits, counts = self.planes[plane]
        block = end // _BLOCK
        part = np.unpackbits(bits[block * _BLOCK // 8:-(-end // 8)])[:end - block * _BLOCK]
        return int(counts[block]) + int(part.sum())

    def access(self, place: int) -> int:
        value = 0
        for i, (bits, _) in enumerate(self.planes):
            bit = int(bits[place >> 3] >> (7 - (place & 7))) & 1
            ones = self._ones(i, place)
            place = self.zeros[i] + ones if bit else place - ones
            value = value << 1 | bit
        return value

    def _range(self, value: int, end: int) -> tuple[int, int]:
        low = 0
        for i in range(len(self.planes)):
            a, b = self._ones(i, low), self._ones(i, end)
            low, end = (self.zeros[i] + a, self.zeros[i] + b) if value >> (len(self.planes) - 1 - i) & 1 else (low - a, end - b)
        return low, end

    def rank(self, value: int, end: int) -> int:
        """Occurrences of ``value`` before ``end``."""
        if value >> len(self.planes):
            return 0
        low, high = self._range(value, end)
        return high - low

    def select(self, value: int, nth: int) -> int:
        """Place of occurrence number ``nth`` (from 0) of ``value``; -1 if there are fewer."""
        if nth < 0 or nth >= self.rank(value, self.size):
            return -1
        low, high = 0, self.size
        while high - low > 1:
            middle = (low + high) // 2
            low, high = (low, middle) if self.rank(value, middle) > nth else (middle, high)
        return low

    def unpack(self) -> np.ndarray:
        """The whole sequence, by undoing the moves from the last plane to the first."""
        ids = np.zeros(self.size, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for i, (packed, _) in reversed(list(enumerate(self.planes))):
            bits = np.unpackbits(packed, count=self.size).view(bool)
            before = np.empty_like(ids)
            ids[self.zeros[i]:] |= ids.dtype.type(1 << (len(self.planes) - 1 - i))
            before[np.flatnonzero(~bits)] = ids[:self.zeros[i]]
            before[np.flatnonzero(bits)] = ids[self.zeros[i]:]
            ids = before
        return ids


def to_bytes(ids: np.ndarray, names: list, lengths: list[int]) -> bytes:
    """A shard file."""
    matrix = WaveletMatrix.build(ids)
    head = json.dumps(names).encode()
    parts = [_HEAD.pack(b"WVMX", len(matrix.planes), len(ids), len(lengths), len(head)), np.array(lengths, "<u4").tobytes(), head]
    for bits, counts in matrix.planes:
        parts += [bits.tobytes(), counts.astype("<u4").tobytes()]
    return b"".join(parts)


def from_bytes(data: bytes) -> tuple[WaveletMatrix, list, np.ndarray]:
    """(token ids, document ids, document lengths) of a shard file."""
    magic, digits, size, documents, head = _HEAD.unpack_from(data)
    if magic != b"WVMX":
        raise ValueError("not a token shard")
    at = _HEAD.size
    lengths = np.frombuffer(data, "<u4", documents, at)
    names = json.loads(data[at + 4 * documents:at + 4 * documents + head])
    at += 4 * documents + head
    planes = []
    for _ in range(digits):
        bits = np.frombuffer(data, np.uint8, -(-size // 8), at)
        counts = np.frombuffer(data, "<u4", -(-size // _BLOCK) + 1, at + len(bits))
        planes.append((bits, counts))
        at += len(bits) + 4 * len(counts)
    return WaveletMatrix(size, planes), names, lengths


def _writer(folder: str, tokenizer, end: int | None, shard_tokens: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, last = word_tokens(tokenizer.value), b"" if end is None else end.to_bytes(4, "little")
        store, root = open_folder(folder)
        names, parts, part = [], [], None

        def flush(part: int, number: int) -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(parts), "<u4")
            name = f"{part:08d}-{number:06d}-{uuid.uuid4().hex}.wvmx"
            with store.open_output_stream(f"{root}/{name}") as out:
                out.write(to_bytes(ids, names, [len(p) // 4 for p in parts]))
            return pa.RecordBatch.from_pylist([{"part": part, "number": number, "file": name, "tokens": len(ids), "documents": len(names)}],
                                              pa.schema([("part", pa.int32()), ("number", pa.int32()), ("file", pa.string()), ("tokens", pa.int64()), ("documents", pa.int64())]))

        number = held = 0
        for batch in batches:
            part = batch.column("part")[0].as_py() if len(batch) else part
            for name, text in zip(batch.column("id").to_pylist(), batch.column("text").cast(pa.binary()), strict=True):
                ids = words.encode(text.as_py(), last)
                names.append(name)
                parts.append(ids)
                held += len(ids) // 4
                if held >= shard_tokens:
                    yield flush(part, number)
                    names, parts, held, number = [], [], 0, number + 1
        if names:
            yield flush(part, number)
    return run


def write_corpus(docs: DataFrame, tokenizer: str, end: int | None = None, id_col: str = "doc_id", text_col: str = "text",
                 shard_tokens: int = SHARD_TOKENS) -> tuple[str, DataFrame]:
    """Write the ids of every text, each followed by ``end``, in ascending order of ``id_col``.

    ``tokenizer`` is the path of a tokenizer file. Null texts count as empty, null ids come first, and repeated
    ids keep any order. Returns the folder and the catalogue: ``file``, ``tokens``, ``documents`` and
    ``start``, the number of tokens in the shards before it. Ids must be integers or strings.
    """
    spark = docs.sparkSession
    folder = new_file_folder(spark, "token-shards")
    shared = spark.sparkContext.broadcast(read_tokenizer(tokenizer))
    ranged = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
              .repartitionByRange(shuffle_partitions(spark), "id").sortWithinPartitions("id")
              .withColumn("part", F.spark_partition_id()))
    written = stage(ranged.mapInArrow(_writer(folder, shared, end, shard_tokens),
                                      "part int, number int, file string, tokens long, documents long"), "token-catalogue").frame
    before, rows = 0, []
    for r in sorted(written.select("part", "number", "file", "tokens", "documents").collect()):  # one row per shard
        rows.append((r.file, r.tokens, r.documents, before))
        before += r.tokens
    return folder, spark.createDataFrame(rows, "file string, tokens long, documents long, start long")


def _reader(folder: str, id_type: pa.DataType) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_folder(folder)
        for batch in batches:
            for file, start in zip(batch.column("file").to_pylist(), batch.column("start").to_pylist(), strict=True):
                with store.open_input_file(f"{root}/{file}") as source:
                    matrix, names, lengths = from_bytes(source.read())
                ids, ends = matrix.unpack().astype("<u4"), np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
                for lo in range(0, len(names), 2_000):
                    some = ends[lo:lo + 2_001]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(names[lo:lo + 2_000], id_type), pa.array(start + some[:-1]),
                         pa.array([ids[a:b].tobytes() for a, b in zip(some[:-1], some[1:], strict=True)], pa.binary())], ["id", "start", "ids"])
    return run


def read_corpus(folder: str, catalogue: DataFrame, id_type: str = "long") -> DataFrame:
    """Per document ``id``, ``start`` (tokens before it in the corpus) and ``ids`` (little-endian unsigned
    32-bit integers), unpacked from the shard files."""
    n = max(1, min(catalogue.count(), 100_000))
    arrow = {"long": pa.int64(), "bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[id_type]
    return catalogue.select("file", "start").repartition(n).mapInArrow(_reader(folder, arrow), f"id {id_type}, start long, ids binary")
