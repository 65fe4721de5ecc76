"""Benchmark decontamination by winnowing.

Two texts share a *window* when a run of ``window`` words of a benchmark item stands in a document
(an item with fewer words is one window as a whole). Comparing every window would mean one row per
word. Winnowing keeps only the smallest hash of k consecutive words in each window's worth of
positions. Both sides choose the same hash inside a shared window, so every shared window has a
common fingerprint, while only about two words in seven give one.

1. Fingerprints of documents and items are joined, which gives candidate (document, item) pairs.
   Spark broadcasts the items' side if it is small and shuffles both sides otherwise.
2. Each hit is extended in both directions along the document and the item. Runs at least
   a window long count, so the result is exact.

Words are runs of ASCII letters and digits and of all characters outside ASCII, with A-Z lower-cased.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricedex.llm.staging import schema_with
from pricedex.llm.words import ALPHANUMERIC, ngrams, slices, text_bytes, word_hashes

#: Consecutive words that an item and a document must share.
WINDOW = 10


def _gram(length: int) -> int:
    """Words per fingerprint for windows of ``length`` words."""
    return (length + 1) // 2


def fingerprints(words: np.ndarray, first: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """(hash, text number) of the fingerprints of each text, for shared runs of ``length`` words or more."""
    if len(words) < length:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    grams = ngrams(words, _gram(length))
    starts = len(words) - length + 1
    least = grams[:starts].copy()
    for i in range(1, length - _gram(length) + 1):
        np.minimum(least, grams[i:i + starts], out=least)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    whole = text[:starts] == text[length - 1:]
    fresh = np.ones(starts, bool)
    fresh[1:] = (least[1:] != least[:-1]) | ~whole[:-1] | (text[1:starts] != text[:starts - 1])
    return least[whole & fresh], text[:starts][whole & fresh]


def _document_prints(lengths: list[int]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, raw, at in slices(batch.column("text")):
                words, first = word_hashes(raw, at, ALPHANUMERIC)
                found = [fingerprints(words, first, n) for n in lengths]
                text = np.concatenate([t for _, t in found])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(pa.array(text + lo)), batch.column("version").take(pa.array(text + lo)),
                     pa.array(np.concatenate([p for p, _ in found]).view(np.int64))], ["id", "version", "print"])
    return run


def _item_prints(window: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text in enumerate(batch.column("text")):
                words, first = word_hashes(*text_bytes(pa.array([text.as_py()], pa.string())), ALPHANUMERIC)
                length = min(window, len(words))
                if length:
                    prints = np.unique(fingerprints(words, first, length)[0]).view(np.int64)
                    n = len(prints)
                    own = batch.select(["item", "item_version"]).take(pa.array([row] * n))
                    yield pa.RecordBatch.from_arrays(
                        [own.column("item"), own.column("item_version"), pa.array(prints), pa.array([length] * n, pa.int32())],
                        ["item", "item_version", "print", "length"])
    return run


def _extend(words: np.ndarray, item: np.ndarray, window: int, hit: np.ndarray) -> bool:
    """Mark in ``hit`` the document words inside shared windows; tell whether there are any."""
    length = min(window, len(item))
    if not length or len(words) < length:
        return False
    k = _gram(length)
    prints, _ = fingerprints(item, np.array([0, len(item)]), length)
    there, here = ngrams(words, k), ngrams(item, k)
    at = np.flatnonzero(np.isin(here, prints))
    order = at[np.argsort(here[at], kind="stable")]
    keys = here[order]
    places = np.flatnonzero(np.isin(there, prints))
    lo, hi = np.searchsorted(keys, there[places], "left"), np.searchsorted(keys, there[places], "right")
    shifts = {int(p - order[j]) for p, a, b in zip(places, lo, hi, strict=True) for j in range(a, b)}
    found = False
    for shift in shifts:
        begin, end = max(0, shift), min(len(words), shift + len(item))
        same = np.concatenate([[False], words[begin:end] == item[begin - shift:end - shift], [False]])
        edges = np.flatnonzero(same[1:] != same[:-1])
        for a, b in zip(edges[::2], edges[1::2], strict=True):
            if b - a >= length:
                hit[begin + a:begin + b] = True
                found = True
    return found


def _measure(window: int, text_at: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, np.ndarray] = {}
        for batch in batches:
            suspects = batch.column("suspects")
            for lo, raw, at in slices(pc.struct_field(batch.column("doc"), text_at)):
                words, first = word_hashes(raw, at, ALPHANUMERIC)
                hits, items = [], []
                for i in range(len(at) - 1):
                    own = words[first[i]:first[i + 1]]
                    hit, found = np.zeros(len(own), bool), set()
                    for suspect in suspects[lo + i].as_py() or []:
                        text = suspect["text"]
                        if text not in known:
                            if len(known) > 10_000:
                                known.clear()
                            known[text] = word_hashes(*text_bytes(pa.array([text], pa.string())), ALPHANUMERIC)[0]
                        if _extend(own, known[text], window, hit) and suspect["item"] is not None:
                            found.add(suspect["item"])
                    hits.append(int(hit.sum()))
                    items.append(sorted(found))
                rows = batch.slice(lo, len(at) - 1)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc"), pa.array(np.diff(first), pa.int64()), pa.array(hits, pa.int64()),
                     pa.array(items, pa.list_(pa.string()))], ["doc", "n_words", "n_hit", "items"])
    return run


def find_leaks(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """One row per document: ``doc`` (all its columns as a struct), ``n_words``, ``n_hit`` (words inside
    shared windows) and ``items`` (ids, as strings and sorted as such, of the items found in it).

    Null and empty texts have no words and no hits. Items without words match nothing. Repeated
    rows each get their own row. Items with a null id mark words but are not listed.
    """
    version = F.xxhash64(text_col).alias("version")
    slim = docs.select(F.col(id_col).alias("id"), version, F.col(text_col).alias("text"))
    tests = items.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).alias("text")).distinct()
    tests = tests.withColumn("item_version", F.xxhash64("text"))
    prints = tests.mapInArrow(_item_prints(window), "item string, item_version long, print long, length int")
    lengths = [r.length for r in prints.select("length").distinct().collect()]  # at most `window` numbers

    schema = schema_with(slim.select("id", "version"), "print long")
    found = slim.mapInArrow(_document_prints(lengths or [window]), schema)
    pairs = found.join(prints.drop("length"), "print").select("id", "version", "item", "item_version").distinct()
    # Fingerprints name their item only. Its text is fetched once for each document that it is compared with.
    texts = tests.select(F.col("item").alias("of_item"), F.col("item_version").alias("of_version"), "text")
    suspects = (pairs.join(texts, F.col("item").eqNullSafe(F.col("of_item")) & (F.col("item_version") == F.col("of_version")))
                .groupBy("id", "version").agg(F.collect_list(F.struct("item", "text")).alias("suspects")))
    rows = docs.select(F.struct("*").alias("doc"), F.col(id_col).alias("id"), version)
    same = rows.id.eqNullSafe(suspects.id) & rows.version.eqNullSafe(suspects.version)
    schema = schema_with(rows.select("doc"), "n_words long, n_hit long, items array<string>")
    return rows.join(suspects, same, "left").select("doc", "suspects").mapInArrow(
        _measure(window, docs.columns.index(text_col)), schema)
