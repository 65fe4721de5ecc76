"""Merkle manifest of a dataset: one root digest that commits to every row, and a proof for each row.

Rows are leaves. Within each group (such as a language) they are sorted, and every ``ARITY`` consecutive nodes are
hashed to one, level by level, until one is left. The same is then done with the groups' last nodes. Digests are the
lower-case hexadecimal SHA-256 of the digests below, one after the other as text.

A row's proof holds, for each level, the digests left and right of its own node. Proofs of many rows overlap, so they
are made together (an *octopus* multiproof): each partition of consecutive leaves works out which nodes its rows need
and cannot derive from its own leaves, fetches this union in one join, derives all shared inner nodes
itself, and only then writes out the proof of each row.

No step holds a whole group: partitions have ``ARITY ** HEIGHT`` leaves, the nodes above them are again
partitioned like that, and leaves are numbered by ranges.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricedex.llm.staging import schema_with, stage
from pricedex.operators.joins import lookup_join
from pricedex.operators.numbering import number_rows

ARITY = 8
#: Levels of the tree that one partition of leaves spans.
HEIGHT = 3

_SPAN = ARITY ** HEIGHT
_TOP = "/"  # the tree over the groups' last nodes; names of the others are empty or start with "="
_NODE = "tree string, level int, place long, digest string"
PROOF = "array<struct<before:string,after:string>>"


def leaf_digest(*values: Column) -> Column:
    """Digest of a row: of each value's length in UTF-8 bytes, a colon and the value as text; ``-`` for a null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def tree_height(size: int) -> int:
    """Levels above the leaves of a tree of ``size`` leaves."""
    height = 0
    while size > ARITY ** height:
        height += 1
    return height


def missing_nodes(places: list[int], size: int, base: int = 0) -> list[tuple[int, int]]:
    """(level, place) of the fewest nodes that the proofs of the given nodes of level ``base`` need besides those that
    follow from these nodes themselves, in a tree of ``size`` leaves."""
    known, out = sorted(set(places)), []
    for level in range(base, tree_height(size)):
        width = -(-size // ARITY ** level)
        parents = sorted({p // ARITY for p in known})
        held = set(known)
        out += [(level, p) for q in parents for p in range(q * ARITY, min(q * ARITY + ARITY, width)) if p not in held]
        known = parents
    return out


def _joined(digests: list[str]) -> str:
    return sha256("".join(digests).encode()).hexdigest()


def _upper_nodes(level: int):
    """The inner nodes above one partition of nodes of ``level``, up to ``HEIGHT`` levels higher."""
    def run(key: tuple[pa.Scalar, ...], nodes: pa.Table) -> pa.Table:
        tree, size = nodes["tree"][0].as_py(), nodes["size"][0].as_py()
        now = dict(sorted(zip(nodes["place"].to_pylist(), nodes["digest"].to_pylist(), strict=True)))
        rows = []
        for up in range(level + 1, min(level + HEIGHT, tree_height(size)) + 1):
            below: dict[int, list[str]] = {}
            for place, digest in now.items():
                below.setdefault(place // ARITY, []).append(digest)
            now = {place: _joined(digests) for place, digests in below.items()}
            rows += [(tree, up, place, digest, size) for place, digest in now.items()]
        columns = list(zip(*rows, strict=True)) or [[]] * 5
        types = (pa.string(), pa.int32(), pa.int64(), pa.string(), pa.int64())
        return pa.table([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["tree", "level", "place", "digest", "size"])
    return run


def inner_nodes(leaves: DataFrame) -> DataFrame:
    """The inner nodes (tree, level, place, digest, size) of the trees over ``leaves`` (tree, size, place, digest), and the
    leaf of each tree that has but one."""
    largest = leaves.agg(F.max("size").alias("n")).first().n or 0
    level, now = 0, leaves.select("tree", F.lit(0).alias("level"), "place", "digest", "size")
    parts = [now.where("size = 1")]
    while level < tree_height(largest):
        block = F.floor(F.col("place") / _SPAN).alias("block")
        made = now.where(F.col("size") > ARITY ** level).groupBy("tree", block).applyInArrow(_upper_nodes(level), f"{_NODE}, size long")
        parts.append(stage(made, "nodes").frame)
        level += HEIGHT
        now = parts[-1].where(F.col("level") == level)
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _roots(nodes: DataFrame) -> DataFrame:
    """(tree, size, digest) of the last node of each tree."""
    last = F.when(F.col("size") == 1, 0)
    for height in range(1, 21):
        last = last.when(F.col("size") <= F.lit(ARITY ** height), height)
    return nodes.where(F.col("level") == last).select("tree", "size", "digest")


def _asked(blocks: pa.RecordBatch) -> list[tuple]:
    rows = []
    for tree, block, size, group, groups in zip(*(blocks.column(c).to_pylist() for c in ("tree", "block", "size", "group", "groups")), strict=True):
        own = range(block * _SPAN, min(block * _SPAN + _SPAN, size))
        rows += [(tree, block, tree, level, place) for level, place in missing_nodes(list(own), size)]
        rows += [(tree, block, _TOP, level, place) for level, place in missing_nodes([group], groups)]
    return rows


def _ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    types = (pa.string(), pa.int64(), pa.string(), pa.int32(), pa.int64())
    for blocks in batches:
        columns = list(zip(*_asked(blocks), strict=True)) or [[]] * 5
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["for_tree", "for_block", "tree", "level", "place"])


def _expand(key: tuple[pa.Scalar, ...], rows: pa.Table, fetched: pa.Table) -> pa.Table:
    """The proof of every leaf of a partition, from its own leaves and the nodes fetched for it."""
    tree, size, group, groups = (rows[c][0].as_py() for c in ("tree", "size", "group", "groups"))
    nodes = {k[:3]: k[3] for k in zip(*(fetched[c].to_pylist() for c in ("tree", "level", "place", "digest")), strict=True)}
    places = rows["place"].to_pylist()
    nodes |= {(tree, 0, p): d for p, d in zip(places, rows["digest"].to_pylist(), strict=True)}

    steps: dict[tuple[str, int, int], dict[str, str]] = {}  # proof step of each node on the way to the root

    def climb(name: str, now: list[int], leaves: int) -> None:
        for level in range(tree_height(leaves)):
            width = -(-leaves // ARITY ** level)
            parents = sorted({p // ARITY for p in now})
            for q in parents:
                run = [nodes[name, level, p] for p in range(q * ARITY, min(q * ARITY + ARITY, width))]
                nodes[name, level + 1, q] = _joined(run)
                for i in range(len(run)):
                    steps[name, level, q * ARITY + i] = {"before": "".join(run[:i]), "after": "".join(run[i + 1:])}
            now = parents

    climb(tree, places, size)
    subroot = nodes[_TOP, 0, group] = nodes[tree, tree_height(size), 0]
    climb(_TOP, [group], groups)
    shared = [steps[_TOP, level, group // ARITY ** level] for level in range(tree_height(groups))]
    proofs = [[steps[tree, level, p // ARITY ** level] for level in range(tree_height(size))] + shared for p in places]
    kind = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
    one = lambda value: pa.array([value] * len(places), pa.string())
    return pa.table([rows["row"].combine_chunks(), one(subroot), one(nodes[_TOP, tree_height(groups), 0]), pa.array(proofs, kind)], ["row", "subroot", "root", "proof"])


def prove(rows: DataFrame, order_col: str, group_col: str, digest_col: str = "leaf") -> DataFrame:
    """One row per row: ``row`` (all columns as a struct), ``subroot`` of its group, ``root`` of the dataset and ``proof``.

    Groups are ordered by name in UTF-8 bytes, null first. Within one, rows are ordered by ``order_col``, null first, and
    rows equal in that by their digest. Repeated rows are leaves of their own. No rows give no rows.
    """
    name = F.coalesce(F.concat(F.lit("="), F.col(f"`{group_col}`")), F.lit(""))
    slim = stage(rows.select(F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row"), name.alias("tree"), F.col(f"`{digest_col}`").alias("digest")), "leaves")
    ranked = number_rows(slim.frame, [F.col("tree"), F.col(f"row.`{order_col}`"), F.col("digest")], "rank", start=0)
    slim.drop()
    trees = ranked.groupBy("tree").agg(F.min("rank").alias("first"), F.count("*").alias("size"))
    trees = number_rows(trees, [F.col("tree")], "group", start=0)
    trees = trees.withColumn("groups", F.lit(trees.count()))
    leaves = lookup_join(ranked, trees, ["tree"], salt_by=["rank"]).withColumn("place", F.col("rank") - F.col("first"))
    leaves = stage(leaves.withColumn("block", F.floor(F.col("place") / _SPAN)), "placed-leaves").frame

    nodes = inner_nodes(leaves)
    top = _roots(nodes).join(trees.select("tree", "group", "groups"), "tree").select(
        F.lit(_TOP).alias("tree"), F.col("groups").alias("size"), F.col("group").alias("place"), "digest")
    top = stage(top, "group-roots").frame
    nodes = nodes.unionByName(inner_nodes(top)).unionByName(top.select("tree", F.lit(0).alias("level"), "place", "digest", "size").where("size > 1"))

    blocks = trees.select("tree", "size", "group", "groups", F.explode(F.expr(f"sequence(0L, floor((size - 1) / {_SPAN}))")).alias("block"))
    asked = blocks.mapInArrow(_ask, "for_tree string, for_block long, tree string, level int, place long")
    # Every partition needs nodes near the root, which are few; those of the lower levels are shared by a few hundred.
    spot, nodes = ["tree", "level", "place"], nodes.drop("size")
    high = (F.col("level") >= 2 * HEIGHT) | (F.col("tree") == _TOP)
    fetched = lookup_join(asked.where(high), nodes.where(high), spot, salt_by=["for_tree", "for_block"]).unionByName(
        asked.where(~high).join(nodes.where(~high), spot))
    schema = schema_with(leaves.select("row"), f"subroot string, root string, proof {PROOF}")
    return leaves.groupBy("tree", "block").cogroup(fetched.groupBy("for_tree", "for_block")).applyInArrow(_expand, schema)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf's digest and its proof."""
    return F.aggregate(proof, leaf, lambda digest, step: F.sha2(F.concat(step.before, digest, step.after), 256))


def proof_digest(proof: Column) -> Column:
    """Digest of all digests in a proof, from the leaves up and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step.before, step.after)), ""), 256)
