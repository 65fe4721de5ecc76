"""The operators applied to a folder of landed tables, one function ``(spark, folder) -> DataFrame`` each.

Every job reads its whole table and returns one row per row of it (packing: per piece), mostly digests that
can be compared between runs. The operators in the other modules return texts, spans and files.
"""

from __future__ import annotations

import os
import string
from secrets import token_hex

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricedex.llm import exact_copies, language, leaks, manifest, packing, pseudonyms, quality, resampling, secrets, similar, vectors, wavelet, web_archive

#: File name of the tokenizer in the folder that $TOKENIZER_DIR names.
TOKENIZER = "word_bpe_49k.json"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def _fold(key: str, folds: int) -> Column:
    """Number of the fold that a row belongs to, by the CRC-32 of its key as text."""
    return F.crc32(F.col(key).cast("string")) % folds


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document stand in 10-word windows of benchmark items, and in which items."""
    found = leaks.find_leaks(_table(spark, folder, "documents").select("doc_id", "text"), _table(spark, folder, "benchmark"))
    return found.select("doc.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The pages as archived and read back: payload size and digest, and which page a repeated payload refers to."""
    pages = _table(spark, folder, "pages")
    kind = pages.schema["page_id"].dataType
    found = web_archive.read_archives(*web_archive.write_archives(pages))
    return found.select(F.col("id").cast(kind).alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast(kind).alias("refers_to"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of 0.9 or more over 3-word shingles."""
    found = similar.find_similar(_table(spark, folder, "documents"), shingle_words=3, percent=90)
    return found.select(F.col("id").alias("doc_id"), F.col("size").alias("n_shingles"), F.col("first_id").alias("component_id"))


def token_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of each document's token ids, read back from the token archive."""
    docs = _table(spark, folder, "documents")
    files, catalogue = wavelet.write_corpus(docs, tokenizer_path(), end=2)
    found = wavelet.read_corpus(files, catalogue, docs.schema["doc_id"].dataType.simpleString())
    return found.select(F.col("id").alias("doc_id"), "start", F.floor(F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the secrets in each document."""
    found = secrets.find_secrets(_table(spark, folder, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("base", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    joined = lambda spans: F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))))
    return found.select("doc.doc_id", *[count(k) for k in secrets.BASE_KINDS], F.sha2(joined("base"), 256).alias("base_sha256"), joined("spans").alias("spans"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document, learned from two thirds of them; ``held_out`` marks the rest."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(_fold("doc_id", 3) == 1, F.lit(False))
    model = language.train(docs.where(~held_out), key=F.col("doc_id"))
    found = language.identify(docs.select("doc_id", "text"), model).select("doc.doc_id", "language", "score")
    return found.select("doc_id", held_out.alias("held_out"), F.col("language").alias("lang_pred"), "score")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 4096 tokens."""
    found = packing.pack(_table(spark, folder, "documents").select("doc_id", "text"), tokenizer_path(), end=1)
    return found.select("doc.doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def pseudonymous_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents with personal numbers and addresses replaced by keyed pseudonyms.

    The key comes from $PSEUDONYM_KEY. Without one, a random key is drawn, so pseudonyms agree within this run only.
    """
    key = os.environ.get("PSEUDONYM_KEY") or token_hex(32)
    return pseudonyms.pseudonymise(_table(spark, folder, "documents"), key).select("doc_id", "text", "replaced")


#: Least score of a text that counts as good.
GOOD = 0.3


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of each document, learned from four fifths of them; ``held_out`` marks the rest."""
    docs, labels = _table(spark, folder, "documents").select("doc_id", "text"), _table(spark, folder, "labels")
    held_out = F.coalesce(_fold("doc_id", 5) == 0, F.lit(False))
    model = quality.train(docs.where(~held_out), labels.where(~held_out))
    found = quality.score(docs, model).select("doc.doc_id", "score")
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays for each group of equal texts."""
    _, fate = exact_copies.find_copies(_table(spark, folder, "documents").select("doc_id", "text"))
    return fate.select(F.col("id").alias("doc_id"), F.col("keep_id"), "group_size", (F.col("row") == F.col("keep_row")).alias("kept"),
                       F.lower(F.hex("digest")).alias("text_sha256"))


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Merkle leaf and proof of each document, and an audit: a third of the texts are lower-cased after the manifest
    was made, and their proofs must fail wherever that changed anything."""
    docs = _table(spark, folder, "documents")
    changed = F.when(_fold("doc_id", 3) == 0, F.translate("text", string.ascii_uppercase, string.ascii_lowercase)).otherwise(F.col("text"))
    leaf = lambda text: manifest.leaf_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)
    leaves = docs.select("doc_id", "lang", leaf(F.col("text")).alias("leaf"), leaf(changed).alias("now"))
    found = manifest.prove(leaves, "doc_id", "lang").withColumn("folded_root", manifest.folded(F.col("row.now"), F.col("proof")))
    return found.select("row.doc_id", "row.leaf", "subroot", "root", manifest.proof_digest(F.col("proof")).alias("proof_sha256"), "folded_root",
                        (F.col("folded_root") == F.col("root")).alias("verified"))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of vectors linked by a cosine of 0.9 or more; the smallest id of each group is kept."""
    found = vectors.find_similar(_table(spark, folder, "embeddings"))
    return found.select(F.col("id").alias("vec_id"), "n_links", F.col("first_id").alias("component_id"), F.col("id").eqNullSafe(F.col("first_id")).alias("kept"))


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's weight and score against the benchmark's texts, and the rank of the twentieth that is drawn."""
    found = resampling.resample(_table(spark, folder, "documents").select("doc_id", "text"), _table(spark, folder, "benchmark"))
    return found.select("doc.doc_id", "n_features", "weight", "score", "rank")
