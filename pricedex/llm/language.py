"""Language identification by prediction by partial matching (PPM).

For each language a tree of byte contexts holds how often each byte followed the last one, two or three
bytes. A byte is coded in the longest context that has seen it. Where a context hasn't, the code pays
for an escape and goes on in the next shorter one, down to a uniform choice. The language that codes a text
shortest wins.

With the counts frozen after training, every (context, byte) has one code length in each language. So the trees of all
languages are kept as arrays, one level for each length of context. The exact code length of a text is then a sum
of looked-up numbers.

White space counts as a space, every digit as 0 and A-Z as a-z. All other bytes stay as they are, in any script.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricedex.llm.staging import schema_with
from pricedex.llm.words import SLICE_BYTES, slices

#: Bytes of context, at most; a byte with its context then fits 32 bits.
ORDER = 3
#: Training texts per language, about.
TEXTS_PER_LANGUAGE = 1_000
UNKNOWN = "und"


def _fold() -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    table[list(b"\t\n\x0b\x0c\r")] = 32
    table[49:58] = 48
    return table


_FOLD = _fold()


def contexts(raw: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Each byte with the three before it, as one number; before a text stand spaces."""
    folded = _FOLD[raw]
    grams = folded.astype(np.uint32)
    starts = at[:-1][at[1:] > at[:-1]]
    sizes = np.diff(np.append(starts, len(raw)))
    for back in range(1, ORDER + 1):
        before = np.full(len(raw), 32, np.uint32)
        before[back:] = folded[:-back]
        for i in range(back):
            before[starts[sizes > i] + i] = 32
        grams |= before << np.uint32(8 * back)
    return grams


class Places:
    """Places of numbers in a sorted array. A table by hash answers nearly always, a binary search where two numbers share a slot."""

    def __init__(self, keys: np.ndarray):
        self.keys = keys
        self.shift = np.uint32(32 - min(24, len(keys).bit_length() + 3))
        self.slots = np.full(1 << (32 - int(self.shift)), -1, np.int32)
        self.slots[self._slot(keys)] = np.arange(len(keys))

    def _slot(self, numbers: np.ndarray) -> np.ndarray:
        return (numbers * np.uint32(0x9E3779B1)) >> self.shift

    def find(self, wanted: np.ndarray) -> np.ndarray:
        """Place of each wanted number, -1 where it is missing."""
        at = self.slots[self._slot(wanted)]
        other = np.flatnonzero((at >= 0) & (self.keys[at] != wanted))
        if len(other):
            place = np.minimum(np.searchsorted(self.keys, wanted[other]), len(self.keys) - 1)
            at[other] = np.where(self.keys[place] == wanted[other], place, -1)
        return at


@dataclass
class Level:
    """Contexts of one length. Rows of the two tables are languages."""
    grams: Places        # context and byte
    bits: np.ndarray     # code length of each of them
    contexts: Places
    escapes: np.ndarray  # what a byte that no language saw in a context costs, beyond its code in the next shorter one


@dataclass
class LanguageModel:
    languages: list[str]
    levels: list[Level]  # by length of context, from none

    def bits(self, grams: np.ndarray, order: int = ORDER) -> np.ndarray:
        """Code length in each language (row) of bytes with ``order`` bytes of context (columns)."""
        if order < 0:
            return np.full((len(self.languages), len(grams)), 8, np.float32)
        level = self.levels[order]
        at = level.grams.find(grams)
        out = level.bits.take(np.maximum(at, 0), axis=1)
        new = np.flatnonzero(at < 0)
        if len(new):
            context = level.contexts.find(grams[new] >> np.uint32(8))
            escape = np.where(context < 0, np.float32(0), level.escapes.take(np.maximum(context, 0), axis=1))
            out[:, new] = escape + self.bits(grams[new] & np.uint32((1 << 8 * order) - 1), order - 1)
        return out

    def code_lengths(self, raw: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Bits that each text (row) takes in each language (column)."""
        out = np.zeros((len(at) - 1, len(self.languages)))
        grams = contexts(raw, at)
        for lo in range(0, len(raw), SLICE_BYTES):  # a long text takes several steps, so memory stays bounded
            bits = self.bits(grams[lo:lo + SLICE_BYTES])
            edges = np.clip(at, lo, lo + bits.shape[1]) - lo
            full = edges[1:] > edges[:-1]
            out[full] += np.add.reduceat(bits.astype(np.float64), edges[:-1][full], axis=1).T
        return out


def fit(languages: list[str], language: np.ndarray, gram: np.ndarray, count: np.ndarray) -> LanguageModel:
    """Freeze the contexts of all languages, given how often each ``gram`` occurred in each language (by its number).

    Escapes follow PPM's method C: a context that saw n bytes of d kinds gives an escape the probability
    d / (n + d). What the shorter context gives to bytes already seen can't occur after an escape, so it is left out.
    """
    model = LanguageModel(languages, [])
    for order in range(ORDER + 1):
        keys, place = np.unique(gram & np.uint32((1 << 8 * (order + 1)) - 1), return_inverse=True)
        seen = np.zeros((len(languages), len(keys)))
        np.add.at(seen, (language, place), count)
        shorter = np.exp2(-model.bits(keys & np.uint32((1 << 8 * order) - 1), order - 1).astype(np.float64))
        context, first, size = np.unique(keys >> np.uint32(8), return_index=True, return_counts=True)
        total, kinds, left = (np.add.reduceat(x, first, axis=1) for x in (seen, (seen > 0).astype(float), np.where(seen > 0, shorter, 0)))
        escape = np.where(total > 0, kinds / np.maximum(total + kinds, 1) / np.maximum(1 - left, 1e-12), 1)
        known = seen / np.repeat(np.maximum(total + kinds, 1), size, axis=1)
        p = np.where(seen > 0, known, np.repeat(escape, size, axis=1) * shorter)
        model.levels.append(Level(Places(keys), -np.log2(p).astype(np.float32), Places(context), -np.log2(escape).astype(np.float32)))
    return model


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lo, raw, at in slices(batch.column("text")):
            names = batch.column("lang").slice(lo, len(at) - 1).dictionary_encode()
            language = np.repeat(names.indices.to_numpy().astype(np.int64), np.diff(at))
            found, n = np.unique(language << 32 | contexts(raw, at), return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [names.dictionary.take(pa.array(found >> 32)), pa.array(found & 0xFFFFFFFF), pa.array(n.astype(np.int64))], ["lang", "gram", "n"])


def train(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", key: Column | None = None,
          texts_per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel | None:
    """Fit on a sample of about ``texts_per_language`` whole texts of each language in ``docs``.

    ``key`` decides which rows are drawn, by its hash. Rows without text or language are left out;
    None if no text is left. Spark counts the contexts, so no text comes to the driver, only the distinct runs of four bytes.
    """
    rows = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), (F.xxhash64(text_col) if key is None else F.xxhash64(key)).alias("key"))
    rows = rows.where("lang is not null and text <> ''")
    sizes = {r.lang: r["count"] for r in rows.groupBy("lang").count().collect()}  # one row per language
    drawn = F.lit(False)
    for name, n in sizes.items():
        drawn = drawn | ((F.col("lang") == name) & (F.pmod("key", F.lit(1 << 20)) <= int(min(1.0, texts_per_language / n) * (1 << 20))))
    counts = rows.where(drawn).select("lang", "text").mapInArrow(_count, "lang string, gram long, n long")
    counts = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow()
    if not len(counts):
        return None
    languages = sorted(set(counts["lang"].to_pylist()))
    return fit(languages, pa.compute.index_in(counts["lang"], pa.array(languages)).to_numpy(),
               counts["gram"].to_numpy().astype(np.uint32), counts["n"].to_numpy())


def _has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def _predict(model) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = model.value
        for batch in batches:
            for lo, raw, at in slices(batch.column("text")):
                rows = batch.slice(lo, len(at) - 1)
                bits = own.code_lengths(raw, at)
                best = bits.argmin(1)
                # Long texts differ by thousands of bits: compare per byte, with the weight of 64 bytes.
                per = (bits - bits.min(1)[:, None]) / np.maximum(np.diff(at), 1)[:, None] * np.minimum(np.diff(at), 64)[:, None]
                score = 1 / np.exp2(-per).sum(1)
                known = [_has_letter(t.as_py()) for t in rows.column("text")]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("rest"), pa.array([own.languages[b] if k else UNKNOWN for b, k in zip(best, known, strict=True)], pa.string()),
                     pa.array(np.where(known, score, 0.0))], ["doc", "language", "score"])
    return run


def identify(docs: DataFrame, model: LanguageModel | None, text_col: str = "text") -> DataFrame:
    """One row per document: ``doc`` (its other columns as a struct), ``language`` and ``score``, 0 to 1.

    Texts that are null or have no letter get ``und`` and score 0, as do all texts without a model.
    """
    rest = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text_col] or [F.lit(None).alias("none")])
    slim = docs.select(rest.alias("rest"), F.col(text_col).alias("text"))
    if model is None:
        return slim.select(F.col("rest").alias("doc"), F.lit(UNKNOWN).alias("language"), F.lit(0.0).alias("score"))
    schema = schema_with(slim.select(F.col("rest").alias("doc")), "language string, score double")
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a number for each language and distinct run of up to four bytes
    return slim.mapInArrow(_predict(shared), schema)
