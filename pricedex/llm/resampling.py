"""Importance resampling: draw the documents that look most like a target, by hashed word n-grams.

Features are all runs of one to three words, dealt over a fixed number of buckets by their CRC-32. A bucket's gain
is the logarithm of how much more frequent it is in the target than in the documents. A document's weight is the
sum of its features' gains. Gumbel noise on top of the weights makes the highest scores a sample without
replacement in which a document's chance grows with its weight; the noise hangs on the document's id alone.

Words come from a ``Split`` of the tokenizers library over text whose A-Z are lower-cased. It has no vocabulary and is
never trained. White space always separates words, so each worker splits a piece between white space once and
remembers the checksums and lengths of its words. The checksum of two words with a space between them follows from
their own checksums and lengths, so whole windows are hashed in a few array operations and no feature is ever spelt out.

Texts are read twice: once to count the buckets, once to sum the gains. Each pass is one step without a shuffle.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, pre_tokenizers

from pricedex.llm.staging import schema_with, stage
from pricedex.operators.numbering import number_rows

BUCKETS, SEED = 10_000, 42
#: Drawn hundredths of the documents that are long enough, and the least number of words of those.
PERCENT, LEAST_WORDS = 5, 20

#: Pieces between white space remembered per Python worker; the memory is emptied when it is full.
KNOWN_PIECES = 1_000_000
#: Texts are taken apart in steps of about this many bytes, whatever their length.
STEP_BYTES = 1 << 20

_WORD = np.dtype([("crc", "<u4"), ("length", "<u4")])
_SPACE = np.uint32(zlib.crc32(b" "))


def _shift_tables() -> np.ndarray:
    """For each power of two n and each byte of a CRC-32: its share in the checksum once n zero bytes follow."""
    low = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        low = np.where(low & 1, (low >> 1) ^ np.uint32(0xEDB88320), low >> 1).astype(np.uint32)
    values = np.arange(256, dtype=np.uint32)[None, :] << (8 * np.arange(4, dtype=np.uint32))[:, None]
    tables = [(values >> 8) ^ low[values & 255]]
    for _ in range(31):
        tables.append(_moved(tables[-1], tables[-1]))
    return np.array(tables)


def _moved(crc: np.ndarray, table: np.ndarray) -> np.ndarray:
    return table[0][crc & 255] ^ table[1][crc >> 8 & 255] ^ table[2][crc >> 16 & 255] ^ table[3][crc >> 24]


_SHIFT = _shift_tables()


def followed(crc: np.ndarray, length: np.ndarray, by: np.ndarray) -> np.ndarray:
    """Checksums of texts with checksums ``crc``, each followed by a text of ``length`` bytes with checksum ``by``."""
    crc = crc.copy()
    for bit in range(int(length.max(initial=0)).bit_length()):
        some = np.flatnonzero(length >> np.uint32(bit) & 1)
        crc[some] = _moved(crc[some], _SHIFT[bit])
    return crc ^ by


class _Pieces(dict):
    """piece of text without white space -> checksum and length of each of its words."""

    def __init__(self) -> None:
        super().__init__()
        self._split = pre_tokenizers.Split(Regex(r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "removed")

    def __missing__(self, piece: bytes) -> bytes:
        if len(self) >= KNOWN_PIECES:
            self.clear()
        text = piece.decode()
        words = [text[start:end].encode() for _, (start, end) in self._split.pre_tokenize_str(text)]
        found = np.array([(zlib.crc32(w), len(w)) for w in words], _WORD).tobytes()
        if len(piece) <= 64:
            self[piece] = found
        return found


_pieces = _Pieces()
_WHITE = re.compile(rb"[ \t-\r]")


def words_of(text: bytes | None) -> bytes:
    """Checksum and length of each word of a text (UTF-8; null: none), in order."""
    found, at, text = [], 0, (text or b"").lower()  # only A-Z change in bytes
    while at < len(text):
        cut = _WHITE.search(text, at + STEP_BYTES)
        end = cut.start() if cut else len(text)
        found += map(_pieces.__getitem__, text[at:end].split())
        at = end
    return b"".join(found)


def features(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """(first row, words per row, row of each feature, checksum of each feature) for slices of the texts."""
    held, size, first = [], 0, 0
    for i, text in enumerate(texts.cast(pa.large_binary())):
        held.append(words_of(text.as_py()))
        size += len(held[-1])
        if size > STEP_BYTES or i == len(texts) - 1:
            yield first, *_windows(held)
            held, size, first = [], 0, i + 1


def _windows(held: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    n_words = np.array([len(h) // _WORD.itemsize for h in held])
    words, row = np.frombuffer(b"".join(held), _WORD), np.repeat(np.arange(len(held)), n_words)
    rows, sums = [row], [words["crc"]]
    for n in (2, 3):
        if len(words) < n:
            break
        spaced = followed(sums[-1][:-1], np.ones(len(words) - n + 1, np.uint32), _SPACE)
        sums.append(followed(spaced, words["length"][n - 1:], words["crc"][n - 1:]))
        rows.append(row[n - 1:])
    whole = [r == row[:len(r)] for r in rows]  # windows that don't reach into the next text
    return n_words, np.concatenate([r[w] for r, w in zip(rows, whole, strict=True)]), np.concatenate([s[w] for s, w in zip(sums, whole, strict=True)])


def _count(buckets: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, _, _, sums in features(batch.column("text")):
                total += np.bincount(sums % buckets, minlength=buckets)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(buckets)), pa.array(total)], ["bucket", "n"])
    return run


def bucket_counts(docs: DataFrame, text_col: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket. Tasks send one sum per bucket, whatever they read."""
    per_task = docs.select(F.col(text_col).alias("text")).mapInArrow(_count(buckets), "bucket long, n long")
    out = np.zeros(buckets, np.int64)
    for row in per_task.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row.bucket] = row.n
    return out


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target to its share in the source, rounded down.
    Every bucket counts one feature more than it has, so none is empty."""
    more, total = len(source), (float(source.sum()), float(target.sum()))
    return np.array([math.floor(1000 * math.log((float(t) + 1) * (total[0] + more) / ((float(s) + 1) * (total[1] + more))))
                     for s, t in zip(source, target, strict=True)])


def _weigh(gains: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, n_words, row, sums in features(batch.column("text")):
                weight = np.bincount(row, gains[sums % len(gains)], len(n_words)).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc").slice(first, len(n_words)), pa.array(n_words), pa.array(np.bincount(row, minlength=len(n_words))), pa.array(weight)],
                    ["doc", "n_words", "n_features", "weight"])
    return run


def gumbel(key: Column, seed: int = SEED) -> Column:
    """Thousandths of standard Gumbel noise, rounded down, from a hash of the seed and the key."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    drawn = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    return F.floor(F.lit(-1000.0) * F.log(-F.log((drawn + 0.5) / F.lit(4294967296.0)))).cast("long")


def resample(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = PERCENT,
             least_words: int = LEAST_WORDS, seed: int = SEED, buckets: int = BUCKETS) -> DataFrame:
    """One row per document: ``doc`` (all columns but the text as a struct), ``n_words``, ``n_features``, ``weight``,
    ``score`` and ``rank``: 1, 2, 3, ... for the drawn ones from the highest score on, null for the others.

    Of the documents with ``least_words`` or more, ``percent`` hundredths are drawn, rounded down; equal scores go by id,
    null ids first. ``target`` has a column ``text``. Null and empty texts have no features and weight 0. Repeated rows
    are documents of their own with the same score. An empty target leaves all gains to how rare a bucket is.
    """
    gains = bucket_gains(bucket_counts(docs, text_col, buckets), bucket_counts(target, "text", buckets))
    rest = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text_col] or [F.lit(None).alias("none")])
    slim = docs.select(rest.alias("doc"), F.col(text_col).alias("text"))
    weighed = slim.mapInArrow(_weigh(gains), schema_with(slim.select("doc"), "n_words long, n_features long, weight long"))
    scored = stage(weighed.withColumn("score", F.col("weight") + gumbel(F.col(f"doc.`{id_col}`"), seed)), "scored").frame

    long_enough = F.col("n_words") >= least_words
    drawn = scored.where(long_enough).count() * percent // 100
    ranked = number_rows(scored.where(long_enough), [F.col("score").desc(), F.col(f"doc.`{id_col}`")], "rank")
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    return ranked.unionByName(scored.where(~long_enough).withColumn("rank", F.lit(None).cast("long")))
