"""Text quality by positive-unlabelled learning.

Trusted good texts are known and the rest of the web is unlabelled, so a plain classifier would take
every good but unlabelled text for a bad one. With the share ``prior`` of good texts, the risk of a
scorer g is written without any bad example:

    prior * E_good[loss(g, good)] + max(0, E_unlabelled[loss(g, bad)] - prior * E_good[loss(g, bad)])

The second term estimates the risk on bad texts. It can't be negative in truth, so it is held at zero
from below, which keeps the model from fitting the noise of the estimate. The loss is logistic, so
the score is an estimated probability.

The model sees only surface features of the whole text: shares of character classes, word lengths
and repetition. It is fitted on a bounded sample of rows; scoring runs over every row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricedex.llm.staging import schema_with
from pricedex.llm.words import SPACED, ngrams, slices, word_hashes

#: At most about this many trusted and this many unlabelled texts are fitted on.
SAMPLE_ROWS = 10_000

#: Character classes counted per text; bytes outside ASCII count as small letters.
_CLASSES = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " ", "\t\n\x0b\x0c\r", ".,;:'\"-()", "!?",
            "|", "#$%&*+/<=>@[\\]^_`{}~"]
_CLASS_OF = np.zeros(256, np.int64)
for _i, _chars in enumerate(_CLASSES):
    _CLASS_OF[[ord(c) for c in _chars]] = _i
_N = len(_CLASSES)


def features(raw: np.ndarray, at: np.ndarray) -> np.ndarray:
    """One row of features per text; an empty text has only zeros and its own mark."""
    texts = len(at) - 1
    sizes = np.diff(at)
    text = np.repeat(np.arange(texts) * _N, sizes)
    shares = np.bincount(text + _CLASS_OF[raw], minlength=texts * _N).reshape(texts, _N) / np.maximum(sizes, 1)[:, None]

    words, first = word_hashes(raw, at, SPACED)
    counts = np.diff(first)
    owner = np.repeat(np.arange(texts), counts)
    again = np.zeros(len(words), bool)
    again[1:] = (words[1:] == words[:-1]) & (owner[1:] == owner[:-1])
    grams = ngrams(words, 4)
    inside = owner[:len(grams)] == owner[len(words) - len(grams):]
    keys = np.sort((grams[inside] & np.uint64((1 << 40) - 1)) | (owner[:len(grams)][inside].astype(np.uint64) << np.uint64(40)))
    repeated = np.bincount((keys[1:][keys[1:] == keys[:-1]] >> np.uint64(40)).astype(np.int64), minlength=texts)
    n = np.maximum(counts, 1)
    extra = np.stack([np.bincount(owner[again], minlength=texts) / n, repeated / n,
                      np.minimum(sizes / n, 50) / 50, np.log1p(counts) / 10, sizes == 0], 1)
    base = np.concatenate([shares, extra], 1)
    return np.concatenate([base, np.sqrt(base[:, :_N + 2]), base[:, :_N + 2] > 0.02], 1)


@dataclass
class QualityModel:
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    prior: float

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Estimated probability, 0 to 1, that each text is good."""
        z = ((x - self.mean) / self.scale) @ self.weights[1:] + self.weights[0]
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def fit(good: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 1500, rate: float = 0.05,
        penalty: float = 1e-4) -> QualityModel:
    """Minimise the non-negative unbiased risk of a logistic model by gradient steps (Adam)."""
    mean, scale = unlabelled.mean(0), unlabelled.std(0) + 1e-3
    p, u = ((np.c_[np.ones(len(x)), (x - mean) / scale]) for x in (good, unlabelled))
    w = np.zeros(p.shape[1])
    first, second = np.zeros_like(w), np.zeros_like(w)
    sigmoid = lambda z: 1 / (1 + np.exp(-np.clip(z, -30, 30)))
    for step in range(1, steps + 1):
        zp, zu = p @ w, u @ w
        bad_risk = np.logaddexp(0, zu).mean() - prior * np.logaddexp(0, zp).mean()
        bad = u.T @ sigmoid(zu) / len(u) - prior * (p.T @ sigmoid(zp)) / len(p)
        # Below zero the estimate is noise: step back from it instead of following it.
        slope = -prior * (p.T @ sigmoid(-zp)) / len(p) + bad if bad_risk >= 0 else -bad
        slope[1:] += penalty * w[1:]
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
        w -= rate / (1 + 3 * step / steps) * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return QualityModel(mean, scale, w, prior)


def _featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, raw, at in slices(batch.column("text")):
            yield pa.RecordBatch.from_arrays([pa.array(list(features(raw, at)), pa.list_(pa.float64()))], ["x"])


def _matrix(texts: DataFrame) -> np.ndarray:
    """Features of a bounded sample."""
    rows = texts.mapInArrow(_featurise, "x array<double>").toArrow().column("x")
    flat = np.asarray(pc.list_flatten(rows), np.float64)
    return flat.reshape(len(rows), len(flat) // max(1, len(rows)))


def _about(df: DataFrame, key: Column, rows: int) -> DataFrame:
    """About ``rows`` rows of ``df`` (all, if it has fewer), the same ones each time."""
    share = min(1.0, rows / max(1, df.count()))
    return df.where(F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1 << 20)) < int(share * (1 << 20)) + 1)


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
          prior: float | None = None, sample_rows: int = SAMPLE_ROWS) -> QualityModel | None:
    """Fit on ``docs`` (the unlabelled web) and on those of them that ``labels`` marks 1 (trusted).

    Without ``prior``, the share of 1 among the labels estimates it. Null ids, labels and
    texts are left out. None if no trusted text is found.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("id is not null and text is not null")
    marks = labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("mark")).where("id is not null and mark is not null")
    if prior is None:
        share = marks.agg(F.avg(F.col("mark").cast("double"))).first()[0]
        prior = min(0.99, max(0.01, share if share is not None else 0.5))
    trusted = _about(marks.where("mark = 1"), F.col("id"), sample_rows).select("id").distinct()
    good = _matrix(texts.join(trusted, "id").select("text"))
    unlabelled = _matrix(_about(texts, F.col("id"), 2 * sample_rows).select("text"))
    return fit(good, unlabelled, prior) if len(good) and len(unlabelled) else None


def _scorer(model: QualityModel | None, text_at: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, raw, at in slices(pc.struct_field(batch.column("doc"), text_at)):
                score = model.scores(features(raw, at)) if model else np.full(len(at) - 1, 0.5)
                yield pa.RecordBatch.from_arrays([batch.column("doc").slice(lo, len(at) - 1), pa.array(score)], ["doc", "score"])
    return run


def score(docs: DataFrame, model: QualityModel | None, text_col: str = "text") -> DataFrame:
    """Per row ``doc`` (all columns as a struct) and ``score``, 0 to 1. Null texts score as empty ones.
    Without a model every score is 0.5."""
    whole = docs.select(F.struct("*").alias("doc"))
    return whole.mapInArrow(_scorer(model, docs.columns.index(text_col)), schema_with(whole, "score double"))
