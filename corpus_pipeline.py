"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, folder) and returns a DataFrame, which ``run`` writes and reads again as the next
stage's documents. All but the last return documents with the columns they came with. A stage's intermediate
tables are removed when the same thread starts the next one, so its result has to be written by then.
"""

from __future__ import annotations

import threading
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricedex.llm import exact_copies, jobs, leaks, packing, quality, similar
from pricedex.llm.staging import Staged, recorded, stage


class _Leftovers(threading.local):
    """Intermediate tables of the last stage that this thread ran."""

    def __init__(self) -> None:
        self.tables: list[Staged] = []


_leftovers = _Leftovers()


def _tidy(apply: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """A stage that first removes the intermediate tables of the stage before it."""
    @wraps(apply)
    def tidied(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        while _leftovers.tables:
            _leftovers.tables.pop().drop()
        with recorded(_leftovers.tables):
            return apply(spark, docs, folder)
    return tidied


@_tidy
def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the texts that the quality classifier rejects."""
    model = quality.train(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return quality.score(docs, model).where(F.col("score") >= jobs.GOOD).select("doc.*")


@_tidy
def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_copies.drop_copies(docs)


@_tidy
def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of similar ones."""
    return similar.drop_similar(docs)


@_tidy
def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that hold a passage of a benchmark."""
    return leaks.find_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet")).where("n_hit = 0").select("doc.*")


@_tidy
def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place every document in sequences of 4096 tokens."""
    return packing.pack(docs.select("doc_id", "text"), jobs.tokenizer_path(), end=1).select("doc.doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


STAGES = [
    ("quality", keep_good),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs, before = spark.read.parquet(f"{folder}/documents.parquet"), None
    for name, apply in STAGES:
        now = stage(apply(spark, docs, folder), f"corpus-{name.replace(' ', '-')}")
        if before:
            before.drop()
        docs, before = now.frame, now
    return docs
