"""Similarity join on word shingles: groups of documents whose sets of shingles nearly agree.

Two documents link when the Jaccard similarity of their sets reaches a threshold t, that is, when they share
at least T = t / (1 + t) * (|a| + |b|) shingles. Finding all documents with T occurrences among a document's
inverted lists is the *T-occurrence problem*. ``search`` solves it by DivideSkip: most lists are
short and get merged, the few long ones are only probed for documents that can still reach T.

An index of the whole corpus fits no task, so documents are first dealt into small groups that hold every
linked pair:

1. *Bands.* The hash range is cut into more bands than two linked sets can differ in elements. So some
   bands of a linked pair hold the same elements in both. The content of each band is a key. If linked sets share c keys at
   least, they still share one when each leaves out its c - 1 most common keys. So those are left out: they are the
   phrases that many texts have in common.
2. *Stars.* Each key names as its centre the document that shares the most keys, which in a family of copies is
   the original. Each document is searched for among its centres. That links most of a family with one
   comparison per member, however large the family is.
3. *Rest.* Where documents with a common key are still in different components, all but the largest
   component of the star are searched for in an index of the whole star, cut into parts of bounded size.

Sets are hashed to 64 bits per shingle, and equal sets count as one from the start.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricedex.llm.staging import Staged, recorded, schema_with, shuffle_partitions, stage
from pricedex.llm.words import SPACED, mix, ngrams, slices, word_hashes

#: Words per shingle and the least similarity, in hundredths.
SHINGLE_WORDS, PERCENT = 5, 80
#: Documents in one index.
INDEX_ROWS = 500
#: Rows of a few numbers each that are sent to every executor; more are joined by a shuffle.
BROADCAST_KEYS = 2_000_000

_STEP = 1.5  # ratio of neighbouring size classes
_SMALL = 64  # elements up to which sets are compared by their first elements


def shingle_sets(raw: np.ndarray, at: np.ndarray, n: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a text with fewer than ``n`` words is one shingle."""
    words, first = word_hashes(raw, at, SPACED)
    grams = ngrams(words, n)
    out = []
    for a, b in zip(first[:-1], first[1:], strict=True):
        out.append(np.unique(grams[a:b - n + 1]) if b - a >= n else ngrams(words[a:b], b - a) if b > a else grams[:0])
    return out


def band_keys(hashes: np.ndarray, percent: int) -> tuple[np.ndarray, int]:
    """The keys of a set, and how many of them it has in common with any set it links with, at least.

    A set takes part in its own size class, and in the next ones as far as a linked set can reach. Two linked sets
    of a class differ in at most ``differ`` elements, so all bands but that many are the same in both. There are
    an eighth more bands than that, which tells copies from texts that share a phrase, and makes up for bands that
    happen to be empty. Small sets could be unlucky there: they use their first elements instead, of which linked
    sets share some for certain.
    """
    size = len(hashes)
    keys, common = [hashes[:0]], [size]
    if size * percent <= _SMALL * 100:
        keys.append(mix(hashes[:size - -(-percent * size // 100) + 1 + size // 10]))
        common.append(1 + percent * size // 1000)
    own = int(log(max(size, 1)) / log(_STEP) + 1e-9)
    classes = [own]
    while size * 100 >= percent * int(_STEP ** (classes[-1] + 1)):
        classes.append(classes[-1] + 1)
    for number in classes if size > _SMALL else []:
        differ = 2 * ceil(_STEP ** (number + 1)) * (100 - percent) // (100 + percent)
        bands = differ + 4 + differ // 8
        width = (1 << 64) // bands + 1
        edges = np.searchsorted(hashes, np.arange(bands, dtype=np.uint64) * np.uint64(width))
        full = np.flatnonzero(np.diff(np.append(edges, size)))
        sums = np.add.reduceat(mix(hashes ^ np.uint64(0x5851F42D4C957F2D)), edges[full])
        keys.append(mix(sums + np.uint64(number * 0x10001 + 1) * (full.astype(np.uint64) + np.uint64(1))))
        common.append(len(full) - differ)
    return np.concatenate(keys), max(1, min(common))


def search(queries: list[np.ndarray], index: list[np.ndarray], percent: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each query, the places in ``index`` of the sets that it links with."""
    sizes = np.array([len(s) for s in index])
    if not len(index) or not sizes.sum():
        return
    elements, owners = np.concatenate(index), np.repeat(np.arange(len(index)), sizes)
    order = np.argsort(elements, kind="stable")  # one inverted list per element: ascending places in the index
    elements, owners = elements[order], owners[order]
    for q, own in enumerate(queries):
        if not len(own):
            continue
        low, high = np.searchsorted(elements, own, "left"), np.searchsorted(elements, own, "right")
        low, high = low[high > low], high[high > low]
        least = np.maximum(-(-percent * (len(own) + sizes) // (100 + percent)), 1)
        smallest = int(least.min())
        # DivideSkip: put aside as many of the longest lists as pay off; a result misses at most these.
        by_length = np.argsort(low - high, kind="stable")
        aside = min(len(low), smallest - 1, int(smallest / (1 + log(int((high - low).max(initial=1))))))
        long, short = by_length[:aside], by_length[aside:]
        lengths = high[short] - low[short]
        starts = np.repeat(low[short] - np.concatenate([[0], np.cumsum(lengths)[:-1]]) if len(short) else low[:0], lengths)
        counts = np.bincount(owners[starts + np.arange(len(starts))], minlength=len(index))
        left = np.flatnonzero(counts + aside >= least)
        for i in long:
            if not len(left):
                break
            members = owners[low[i]:high[i]]
            at = np.minimum(np.searchsorted(members, left), len(members) - 1)
            counts[left] += members[at] == left
        yield q, left[counts[left] >= least[left]]


def _sketch(n: int, percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, raw, at in slices(batch.column("text")):
                sets = shingle_sets(raw, at, n)
                keys, common = zip(*(band_keys(s, percent) for s in sets), strict=True)
                offsets = np.concatenate([[0], np.cumsum([len(k) for k in keys])]).astype(np.int32)
                rows = batch.slice(lo, len(sets))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("id"), rows.column("version"), pa.array([len(s) for s in sets], pa.int64()), _set_ids(sets),
                     pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(keys).view(np.int64))),
                     pa.array(common, pa.int64())], ["id", "version", "size", "set_id", "keys", "common"])
    return run


def _set_ids(sets: list[np.ndarray]) -> pa.Array:
    """A number per set, null for the empty one."""
    sums = [int(mix(np.array([mix(s).sum(dtype=np.uint64) + np.uint64(len(s))]))[0].view(np.int64)) if len(s) else None for s in sets]
    return pa.array(sums, pa.int64())


def _load_sets(n: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, raw, at in slices(batch.column("text")):
                sets = shingle_sets(raw, at, n)
                yield pa.RecordBatch.from_arrays(
                    [_set_ids(sets), pa.array([s.tobytes() for s in sets], pa.binary())], ["set_id", "elements"])
    return run


def _search_groups(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows sorted by group with the index rows of each group first. Gives the links between a group's queries
    and its index, leaving out those between documents that earlier ones connect already."""
    def links(group: list[tuple[bool, int, bytes]]) -> Iterator[tuple[int, int]]:
        indexed = [(i, np.frombuffer(e, np.uint64)) for query, i, e in group if not query]
        asked = [(i, np.frombuffer(e, np.uint64)) for query, i, e in group if query]
        above: dict[int, int] = {}

        def top(node: int) -> int:
            while node in above:
                above[node] = node = above.get(above[node], above[node])
            return node

        for q, found in search([s for _, s in asked], [s for _, s in indexed], percent):
            for place in found:
                a, b = top(asked[q][0]), top(indexed[place][0])
                if a != b:
                    above[a] = b
                    yield asked[q][0], indexed[place][0]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, held, queries = None, [], 0
        for batch in batches:
            found: list[tuple[int, int]] = []
            for key, query, set_id, elements in zip(*(batch.column(c) for c in ("group", "query", "set_id", "elements")), strict=True):
                key, query = key.as_py(), query.as_py()
                if key != group or queries >= INDEX_ROWS:
                    found += links(held)
                    # A group with many queries goes on with the same index.
                    held, queries = ([h for h in held if not h[0]] if key == group else []), 0
                    group = key
                held.append((query, set_id.as_py(), elements.as_py()))
                queries += query
            yield _links(found)
        yield _links(list(links(held)))
    return run


def _links(found: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([a for a, _ in found], pa.int64()), pa.array([b for _, b in found], pa.int64())], ["a", "b"])


def components(links: DataFrame) -> DataFrame:
    """(node, component): the smallest node reachable from each node of the links (a, b).

    In each round every node takes the smallest component among its neighbours and follows it to that
    component's own, so long chains shorten by half.
    """
    both = stage(links.where("a <> b").distinct().select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
                 .where("a <> b").distinct(), "links").frame
    now = stage(both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("component")).withColumnRenamed("a", "node"), "components").frame
    while True:
        near = both.join(now.select(F.col("node").alias("b"), "component"), "b").groupBy("a").agg(F.min("component").alias("near"))
        hop = now.join(near, now.node == near.a, "left").select("node", "component", F.least("component", "near").alias("next"))
        jump = now.select(F.col("node").alias("next"), F.col("component").alias("far"))
        after = stage(hop.join(jump, "next", "left").select("node", F.least("next", "far").alias("component"),
                                                            (F.least("next", "far") < F.col("component")).alias("moved")), "components").frame
        now = after.drop("moved")
        if after.where("moved").isEmpty():
            return now


def _small(rows: DataFrame) -> DataFrame:
    """A staged table of a few numbers per row, marked for broadcast while it is small, so that what it is joined to stays in place."""
    return F.broadcast(rows) if rows.count() <= BROADCAST_KEYS else rows


def find_similar(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS,
                 percent: int = PERCENT) -> DataFrame:
    """One row per document: ``id``, ``version`` (a hash of the text), ``size`` of its set, and the group's smallest
    member in ``first_id`` and ``first_version``: the smallest id reachable over links, itself included.

    Words are runs of anything but ASCII white space, with A-Z lower-cased. Null and empty texts have empty
    sets, and each such row is a group of its own. Null ids come last. Rows equal in id and text share a row's fate.
    """
    made: list[Staged] = []
    with recorded(made):
        found = _grouped(docs, id_col, text_col, shingle_words, percent)
    for table in made:
        if table is not found:
            table.drop()
    return found.frame


def _grouped(docs: DataFrame, id_col: str, text_col: str, shingle_words: int, percent: int) -> Staged:
    """What :func:`find_similar` returns, written to a table of its own."""
    spark = docs.sparkSession
    version = F.xxhash64(text_col).alias("version")
    slim = docs.select(F.col(id_col).alias("id"), version, F.col(text_col).alias("text"))
    schema = schema_with(slim.select("id", "version"), "size long, set_id long, keys array<bigint>, common long")
    sketches = stage(slim.mapInArrow(_sketch(shingle_words, percent), schema), "sketches")
    rows = stage(sketches.frame.drop("keys", "common"), "set-sizes").frame

    # Nearly all keys belong to one document: only those counted twice are worth their documents' ids.
    keyed = sketches.frame.where("set_id is not null").select("set_id", "common", F.explode("keys").alias("key"))
    shared = _small(stage(keyed.groupBy("key").count().where("count > 1"), "shared-keys").frame)
    # A set has as many keys as bands, so its window is no larger than the text it comes from.
    own = Window.partitionBy("set_id")
    rare = keyed.join(shared, "key").dropDuplicates(["set_id", "key"]).select(
        "key", "set_id", "common", F.row_number().over(own.orderBy(F.desc("count"), "key")).alias("place"), F.count("*").over(own).alias("weight"))
    rare = stage(rare.where("place >= common").select("key", "set_id", "weight"), "members")
    sketches.drop()

    # Stars: the centre of a key is the document with the most shared keys.
    best = rare.frame.groupBy("key").agg(F.max(F.struct("weight", "set_id")).alias("best")).select("key", F.col("best.set_id").alias("centre"))
    member = stage(rare.frame.select("key", "set_id").join(best, "key"), "star-members").frame
    rare.drop()
    stars = member.where("set_id <> centre").select("set_id", "centre").distinct()

    # Only documents that share a key are read again, one for each different set.
    chosen = rows.join(member.select("set_id").distinct(), "set_id", "left_semi").groupBy("set_id").agg(
        F.min(F.struct(F.col("id").isNull().alias("last"), "id", "version")).alias("one")).select(F.col("one.id").alias("id"), F.col("one.version").alias("version"))
    chosen = _small(stage(chosen.distinct(), "chosen").frame)
    again = slim.join(chosen, slim.id.eqNullSafe(chosen.id) & (slim.version == chosen.version), "left_semi").select("text")
    sets = stage(again.mapInArrow(_load_sets(shingle_words), "set_id long, elements binary").dropDuplicates(["set_id"]), "sets").frame

    def searched(asked: DataFrame, indexed: DataFrame) -> DataFrame:
        """Links of the rows (group, salt, set_id) of ``asked`` with those of ``indexed`` in the same group and salt."""
        both = _small(stage(asked.withColumn("query", F.lit(True)).unionByName(indexed.withColumn("query", F.lit(False))), "wanted").frame)
        full = sets.join(both, "set_id").select(F.xxhash64("group", "salt").alias("group"), "query", "set_id", "elements")
        return full.repartition(shuffle_partitions(spark), "group").sortWithinPartitions("group", "query").mapInArrow(
            _search_groups(percent), "a long, b long")

    # A large star is spread over many tasks, each with its own copy of the centre.
    salted = stage(stars.select(F.col("centre").alias("group"), F.pmod(F.xxhash64("set_id"), F.lit(64)).alias("salt"), "set_id"), "stars").frame
    hubs = salted.select("group", "salt").distinct().withColumn("set_id", F.col("group"))
    links = stage(searched(salted, hubs), "star-links").frame
    label = components(links)

    # Rest: stars with keys whose documents are still apart.
    placed = stage(member.join(label, member.set_id == label.node, "left").select(
        "key", "centre", "set_id", F.coalesce("component", "set_id").alias("part")), "placed").frame
    open_keys = placed.groupBy("key").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low < high").select("key")
    apart = stage(placed.join(open_keys, "key").select("centre", "set_id", "part").distinct(), "apart").frame
    parts = apart.groupBy("centre", "part").agg(F.count("*").alias("n"))
    star = parts.groupBy("centre").agg(F.sum("n").alias("n"), F.max(F.struct("n", "part")).alias("largest")).select(
        "centre", F.ceil(F.col("n") / INDEX_ROWS).cast("long").alias("pieces"), F.col("largest.part").alias("largest"))
    apart = stage(apart.join(star, "centre").withColumnRenamed("centre", "group"), "apart").frame
    indexed = apart.select("group", F.pmod(F.xxhash64("set_id"), F.col("pieces")).alias("salt"), "set_id")
    asked = apart.where("part <> largest").select("group", F.explode(F.expr("sequence(0L, pieces - 1)")).alias("salt"), "set_id")
    label = components(links.unionByName(stage(searched(asked, indexed), "rest-links").frame))

    joined = rows.join(label, rows.set_id == label.node, "left").withColumn("group", F.coalesce("component", "set_id"))
    best = joined.where("group is not null").groupBy("group").agg(F.min(F.struct(F.col("id").isNull().alias("last"), "id", "version")).alias("first"))
    out = joined.join(best, "group", "left").select(
        "id", "version", "size", F.when(F.col("group").isNull(), F.col("id")).otherwise(F.col("first.id")).alias("first_id"),
        F.when(F.col("group").isNull(), F.col("version")).otherwise(F.col("first.version")).alias("first_version"))
    return stage(out, "similar")


def drop_similar(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS,
                 percent: int = PERCENT) -> DataFrame:
    """``docs`` with one document left of each group, the one with the smallest id; columns as they were."""
    found = find_similar(docs, id_col, text_col, shingle_words, percent)
    gone = _small(stage(found.where("not (id <=> first_id and version <=> first_version)").select(
        F.col("id").alias("_gone_id"), F.col("version").alias("_gone_version")).distinct(), "near-copies").frame)
    same = docs[id_col].eqNullSafe(gone["_gone_id"]) & (F.xxhash64(docs[text_col]) == gone["_gone_version"])
    return docs.join(gone, same, "left_anti")
