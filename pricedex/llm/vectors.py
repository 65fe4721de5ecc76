"""Near copies among embedding vectors: groups linked by cosine similarity.

1. *Cells.* Spherical k-means, fitted on a bounded sample, cuts the sphere into about ``sqrt(n) / 4`` cells. Every
   vector belongs to the cell of its nearest centre.
2. *Visits.* Two similar vectors may lie on both sides of a border. So a vector also visits each cell whose border is
   within ``MARGIN``. A pair is found if one of the two visits the other's cell. Borders cut a pair at
   a random angle, so the more dimensions there are, the closer to the border both must lie. At 64 dimensions
   and a cosine of just 0.9, 95 % of the pairs are found, at 0.96 over 99.8 % (measured on random vectors).
   ``margin`` = sin(angle / 2) finds every pair, at the cost of many more visits.
3. *Products.* A cell's vectors are multiplied in blocks of bounded size, in double precision. A cell with more vectors
   than a block is spread over one task per pair of blocks. A block reports each vector's number of links and only as
   many pairs as it takes to connect what is linked, never all pairs.

Equal vectors are one from the start and only counted, so a vector that a third of all rows repeat costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricedex.llm.similar import components
from pricedex.llm.staging import stage
from pricedex.operators.joins import lookup_join

#: Least cosine of linked vectors, and the greatest distance to the border of a visited cell.
COSINE, MARGIN = 0.9, 0.05
#: Most centres, sampled vectors per centre, and rounds of k-means.
CENTRES, SAMPLE, ROUNDS = 4096, 16, 8
#: Vectors of one side of a block product.
BLOCK = 2048

_PLACED = "cell long, i int, j int, role int, node long, weight long, home long, visits array<long>, vector "


@dataclass
class Cells:
    """Unit centres of the cells and how far apart they are."""

    centres: np.ndarray
    margin: float

    def __post_init__(self) -> None:
        apart = np.sqrt(np.maximum(2 - 2 * self.centres @ self.centres.T, 1e-12))
        np.fill_diagonal(apart, 1)
        self._apart = apart

    def place(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The home cell of each unit vector, and which cells it visits (its home among them)."""
        near = vectors @ self.centres.T
        home = near.argmax(1)
        return home, near[np.arange(len(home)), home][:, None] - near <= self.margin * self._apart[home]


def fit(sample: np.ndarray, n_cells: int, margin: float = MARGIN) -> Cells:
    """Spherical k-means over unit vectors; a cell that runs empty starts again from a random vector."""
    rng = np.random.default_rng(0)
    centres = sample[rng.choice(len(sample), n_cells, replace=False)]
    for _ in range(ROUNDS):
        home = (sample @ centres.T).argmax(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, home, sample)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(length > 1e-9, sums / np.maximum(length, 1e-9), sample[rng.integers(len(sample), size=n_cells)])
    return Cells(centres, margin)


def _unit(column: pa.Array) -> np.ndarray:
    """The vectors, all of one length, as rows of length 1 in double precision."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    flat = flat / np.abs(flat).max(1, keepdims=True)  # the squares of very large or small components don't fit a double
    return flat / np.linalg.norm(flat, axis=1, keepdims=True)


def _placed(batches: Iterator[pa.RecordBatch], cells: dict[int, Cells]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, int]]:
    """Rows of one width with their homes and visits, and the number of that width's first cell. Widths without a model have one cell each."""
    for batch in batches:
        widths = batch.column("vector").value_lengths().to_numpy()
        for width in np.unique(widths):
            for at in range(0, batch.num_rows, BLOCK):  # bounds the products with the centres
                rows = batch.take(pa.array(at + np.flatnonzero(widths[at:at + BLOCK] == width)))
                unit = _unit(rows.column("vector"))
                known = cells.get(int(width)) or Cells(np.ones((1, width)) / sqrt(width), 0.0)
                yield rows, *known.place(unit), int(width) * CENTRES


def _sizes(shared) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, home, visits, first in _placed(batches, shared.value):
            own = np.bincount(home, minlength=visits.shape[1])
            used = np.flatnonzero(visits.any(0))
            yield pa.RecordBatch.from_arrays([pa.array(first + used), pa.array(own[used]), pa.array(visits.sum(0)[used] - own[used])], ["cell", "own", "guests"])
    return run


def _deal(shared, sizes) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A copy of each vector for every block product it takes part in.

    Role 0 and 1 are the two sides of a product of two blocks of one cell; role 2 are guests. Guests are dealt over
    parts of bounded size: part 0 joins the products of each block with itself, part p has products (i, -p) of its own.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, home, visits, first in _placed(batches, shared.value):
            nodes = rows.column("node").to_numpy()
            out = []
            for r, c in zip(*np.nonzero(visits), strict=True):
                own, guests = sizes.value.get(first + int(c), (0, 0))
                blocks, parts = -(-own // BLOCK), max(1, -(-guests // BLOCK))
                if c == home[r]:
                    b = int(nodes[r]) % blocks
                    out += [(r, c, min(b, k), max(b, k), int(b > k)) for k in range(blocks)]
                    out += [(r, c, b, -p, 0) for p in range(1, parts)]
                else:
                    p = int(nodes[r]) % parts
                    out += [(r, c, k, -p if p else k, 2) for k in range(blocks)]
            row, cell, i, j, role = (np.array(c) for c in zip(*out, strict=True))
            visited = pa.array([first + np.flatnonzero(v) for v in visits], pa.list_(pa.int64()))
            copied = pa.RecordBatch.from_arrays([rows.column("node"), rows.column("weight"), pa.array(first + home), visited, rows.column("vector")],
                                                ["node", "weight", "home", "visits", "vector"]).take(pa.array(row))
            yield pa.RecordBatch.from_arrays([pa.array(first + cell), pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(role, pa.int32()), *copied.columns],
                                             ["cell", "i", "j", "role", *copied.schema.names])
    return run


def _spanning(near: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> Iterator[tuple[int, int]]:
    """Pairs enough to connect whatever the links ``near`` connect."""
    group = np.arange(near.shape[1])
    for i in np.flatnonzero(near.any(1)):
        found = np.flatnonzero(near[i])
        yield rows[i], columns[found[0]]
        apart, at = np.unique(group[found], return_index=True)
        for other, k in zip(apart[1:], at[1:], strict=True):
            yield columns[found[at[0]]], columns[found[k]]
            group[group == other] = apart[0]


def _compare(cosine: float) -> Callable[[tuple[pa.Scalar, ...], pa.Table], pa.Table]:
    """Links of one block product: (a, b, null) pairs that connect, (a, null, n) numbers of linked rows."""
    def run(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        cell, i, j = (k.as_py() for k in key)
        role, node = rows["role"].to_numpy(), rows["node"].to_numpy()
        weight, home = rows["weight"].to_numpy(), rows["home"].to_numpy()
        vectors = _unit(rows["vector"].combine_chunks())
        visits = rows["visits"].combine_chunks()
        # Equal rows of the input come as several rows of one node.
        first = np.zeros(len(node), bool)
        first[np.unique(np.stack([role, node]), axis=1, return_index=True)[1]] = True
        side = [np.flatnonzero(first & (role == k)) for k in range(3)]
        linked, pairs = np.zeros(len(node), np.int64), []

        def multiply(a: np.ndarray, b: np.ndarray, skip: np.ndarray | None = None, both: bool = True) -> None:
            if not len(a) or not len(b):
                return
            near = vectors[a] @ vectors[b].T >= cosine
            if skip is not None:
                near &= ~skip
            linked[a] += near @ weight[b]
            if both:
                linked[b] += weight[a] @ near
            pairs.extend(_spanning(near, node[a], node[b]))

        if i == j:
            multiply(side[0], side[0], np.eye(len(side[0]), dtype=bool), both=False)
        else:
            multiply(side[0], side[1])
        # If each visits the other's cell, the pair belongs to the higher cell.
        of, visited = np.repeat(np.arange(len(node)), visits.value_lengths().to_numpy()), visits.flatten().to_numpy()
        for other in np.unique(home[side[2]]):
            guests = side[2][home[side[2]] == other]
            twice = np.isin(side[0], of[visited == other]) & (other > cell)
            multiply(guests, side[0], np.broadcast_to(twice, (len(guests), len(side[0]))))
        some = np.flatnonzero(linked)
        a = [p for p, _ in pairs] + node[some].tolist()
        b = [p for _, p in pairs] + [None] * len(some)
        return pa.table([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array([None] * len(pairs) + linked[some].tolist(), pa.int64())], ["a", "b", "n"])
    return run


def find_similar(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", cosine: float = COSINE, margin: float = MARGIN) -> DataFrame:
    """One row per row: ``id``, ``n_links`` (other rows linked directly) and ``first_id``, the smallest id reachable by links.

    Vectors that are null, empty or zero, or that hold null or infinite components, link with nothing and are a group each.
    Vectors of different lengths don't link. Equal vectors link whatever their ids; null ids come last.
    """
    spark = rows.sparkSession
    vector = F.col(f"`{vector_col}`")
    usable = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x)) & F.exists(vector, lambda x: x != 0)
    slim = rows.select(F.col(f"`{id_col}`").alias("id"), F.when(usable, F.xxhash64(vector)).alias("node"), vector.alias("vector"))
    members = slim.where("node is not null")
    nodes = members.groupBy("node").agg(F.min("id").alias("first_id"), F.count("*").alias("weight"))
    repeated = nodes.where("weight > 1")
    # One row stays of each vector. Most aren't repeated, so this hardly ever moves any.
    single = lookup_join(members, repeated, ["node"], salt_by=["id"], how="left").where("weight is null or id <=> first_id")
    single = single.select("node", F.coalesce("weight", F.lit(1)).alias("weight"), "vector")

    widths = {r.width: r.n for r in members.groupBy(F.size("vector").alias("width")).agg(F.count("*").alias("n")).orderBy(F.col("n").desc()).limit(1).collect()}
    cells = {}
    for width, n in widths.items():  # the most common width
        n_cells = min(CENTRES, max(1, round(sqrt(n) / 4)))
        share = min(1.0, n_cells * SAMPLE / n)
        drawn = members.where((F.size("vector") == width) & (F.pmod(F.xxhash64("id", "node"), F.lit(1 << 20)) <= share * (1 << 20)))
        sample = drawn.select("vector").toArrow()["vector"].combine_chunks()
        if len(sample):
            cells[width] = fit(_unit(sample), min(n_cells, len(sample)), margin)
    shared = spark.sparkContext.broadcast(cells)
    counted = single.mapInArrow(_sizes(shared), "cell long, own long, guests long").groupBy("cell").agg(F.sum("own").alias("own"), F.sum("guests").alias("guests"))
    sizes = spark.sparkContext.broadcast({r.cell: (r.own, r.guests) for r in counted.collect()})

    found = single.mapInArrow(_deal(shared, sizes), _PLACED + slim.schema["vector"].dataType.simpleString()).groupBy("cell", "i", "j").applyInArrow(_compare(cosine), "a long, b long, n long")
    found = stage(found, "vector-links").frame
    label = components(found.where("b is not null").select("a", "b"))
    counts = found.where("n is not null").groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("n"))
    grouped = label.join(nodes, "node").groupBy("component").agg(F.min("first_id").alias("first_id"))
    linked = label.join(counts, "node").join(grouped, "component").select("node", "n", F.col("first_id").alias("group_id"))
    # Only vectors with a link or a copy have anything to look up.
    known = linked.join(repeated, "node", "full_outer").select(
        "node", (F.coalesce("n", F.lit(0)) + F.coalesce("weight", F.lit(1)) - 1).alias("n_links"), F.coalesce("group_id", "first_id").alias("first_id"))
    out = lookup_join(slim.select("id", "node"), known, ["node"], salt_by=["id"], how="left")
    return out.select("id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("first_id", "id").alias("first_id"))
