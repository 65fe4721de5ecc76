"""Manifest, vector groups and resampling against plain versions of themselves."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricedex.llm import manifest, resampling, vectors


def low(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves):
    """The last node over the leaves, and each leaf's siblings (before, after) by level."""
    now, proofs, above = list(leaves), [[] for _ in leaves], list(range(len(leaves)))
    while len(now) > 1:
        for leaf, at in enumerate(above):
            run = now[at // 8 * 8:at // 8 * 8 + 8]
            proofs[leaf].append(("".join(run[:at % 8]), "".join(run[at % 8 + 1:])))
        now = [sha(*now[i:i + 8]) for i in range(0, len(now), 8)]
        above = [at // 8 for at in above]
    return now[0], proofs


def plain_proofs(rows):
    """(id, leaf, subroot, root, proof) for rows (group, id, leaf)."""
    groups = defaultdict(list)
    for group, key, leaf in rows:
        groups[group].append(((key is not None, key or 0), leaf, key))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: plain_tree([leaf for _, leaf, _ in sorted(groups[g])]) for g in order}
    root, upper = plain_tree([trees[g][0] for g in order])
    return [(key, leaf, trees[g][0], root, tuple(proof + upper[k])) for k, g in enumerate(order)
            for (_, leaf, key), proof in zip(sorted(groups[g]), trees[g][1], strict=True)]


@pytest.mark.parametrize("sizes", [{"en": 5000, "de": 513, None: 8, "é": 9, "": 1, "x": 64}, {"en": 1}, {None: 600}, {f"g{i}": 1 for i in range(70)}])
def test_manifest(spark, sizes):
    rng = random.Random(4)
    rows = [(group, i if i % 50 else None, sha(f"{group}{i // 3}")) for group, n in sizes.items() for i in range(n)]
    rng.shuffle(rows)
    found = manifest.prove(spark.createDataFrame(rows, "subroot string, id long, leaf string"), "id", "subroot")
    found = found.withColumn("again", manifest.folded(F.col("row.leaf"), F.col("proof"))).withColumn("digest", manifest.proof_digest(F.col("proof"))).collect()
    want = Counter(plain_proofs(rows))
    assert Counter((r.row.id, r.row.leaf, r.subroot, r.root, tuple(map(tuple, r.proof))) for r in found) == want
    assert all(r.again == r.root and r.digest == sha(*[d for step in r.proof for d in step]) for r in found)


def test_manifest_without_rows(spark):
    assert manifest.prove(spark.createDataFrame([], "id long, lang string, leaf string"), "id", "lang").isEmpty()


def test_missing_nodes():
    assert manifest.missing_nodes([0], 9) == [(0, p) for p in range(1, 8)] + [(1, 1)]
    assert manifest.missing_nodes([0, 8], 9) == [(0, p) for p in range(1, 8)]
    assert manifest.missing_nodes(range(9), 9) == [] == manifest.missing_nodes([0], 1)


def test_leaf_digest(spark):
    row = spark.createDataFrame([(7, None, "é:", "")], "a long, b string, c string, d string")
    assert row.select(manifest.leaf_digest(*[F.col(c) for c in "abcd"])).first()[0] == sha("1:7", "-", "3:é:", "0:")


def plain_groups(rows, least):
    unit = []
    for _, v in rows:
        ok = v and all(x is not None and math.isfinite(x) for x in v) and any(v)
        unit.append(np.array(v, float) / np.linalg.norm(np.array(v, float)) if ok else None)
    links, group = [0] * len(rows), list(range(len(rows)))
    for i, a in enumerate(unit):
        for j in range(i):
            b = unit[j]
            if a is not None and b is not None and len(a) == len(b) and float(a @ b) >= least:
                links[i] += 1
                links[j] += 1
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    last = lambda key: (key is None, key or 0)
    first = {g: min((rows[i][0] for i in range(len(rows)) if group[i] == g), key=last) for g in group}
    return Counter((rows[i][0], links[i], first[group[i]]) for i in range(len(rows)))


@pytest.mark.parametrize("block", [2048, 7])
def test_vector_groups(spark, monkeypatch, block):
    """With the margin that misses nothing, also where a cell takes many blocks."""
    monkeypatch.setattr(vectors, "BLOCK", block)
    rng = np.random.default_rng(3)
    base = rng.normal(size=(150, 12))
    near = base[rng.integers(0, 40, 250)] + rng.normal(size=(250, 12)) * 0.25
    rows = [(i, v.tolist()) for i, v in enumerate(np.concatenate([base, near]).astype(np.float32))]
    rows += [(1000 + i, rows[3][1]) for i in range(20)] + [rows[5], (None, rows[6][1]), (2000, [2 * x for x in rows[7][1]])]
    rows += [(3000, None), (3001, []), (3002, [0.0] * 12), (3003, [1.0, None] * 6), (3004, [float("nan")] * 12), (3005, [float("inf")] * 12), (3006, [1.0, 2.0]), (3007, [2.0, 4.0])]
    frame = spark.createDataFrame(rows, "first_id long, weight array<float>").repartition(4)
    found = vectors.find_similar(frame, "first_id", "weight", margin=math.sin(math.acos(0.9) / 2) + 1e-9)
    assert Counter(map(tuple, found.collect())) == plain_groups(rows, 0.9)


def test_vector_recall(spark):
    """Pairs that are only just similar, in as many dimensions as real embeddings have: the default margin finds nine of ten."""
    rng = np.random.default_rng(5)
    unit = lambda v: v / np.linalg.norm(v, axis=1, keepdims=True)
    a = unit(rng.normal(size=(3000, 64)))
    turn = rng.normal(size=a.shape)
    turn = unit(turn - (turn * a).sum(1, keepdims=True) * a)
    b = 0.901 * a + math.sqrt(1 - 0.901 ** 2) * turn
    rows = [(i, v.tolist()) for i, v in enumerate(np.concatenate([a, b]))]
    found = vectors.find_similar(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    linked = found.where("n_links > 0").count()
    assert 0.9 * 6000 <= linked <= 6000
    assert found.where("n_links > 1 or (n_links = 1 and first_id <> vec_id and first_id <> vec_id - 3000)".replace("vec_id", "id")).isEmpty()


def test_vectors_without_rows(spark):
    assert vectors.find_similar(spark.createDataFrame([], "vec_id long, embedding array<float>")).isEmpty()


def split(text):
    return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", low(text))


def runs(text):
    words = split(text)
    return [zlib.crc32(" ".join(words[i:i + n]).encode()) % 10000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]


@pytest.mark.parametrize("target", [["w1 w2 W3. w4", None, "w7 w8", "", "w1 w2"], []])
def test_resampling(spark, odd_documents, monkeypatch, target):
    monkeypatch.setattr(resampling, "STEP_BYTES", 1000)
    rows = [(r.doc_id, r.text) for r in odd_documents.collect()]
    source, wanted = Counter(b for _, t in rows for b in runs(t)), Counter(b for t in target for b in runs(t))
    totals = sum(source.values()), sum(wanted.values())
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (totals[0] + 10000) / ((source[b] + 1) * (totals[1] + 10000))))
    scored = []
    for key, text in rows:
        weight = sum(map(gain, runs(text)))
        drawn = int(sha(f"42:{'' if key is None else key}")[:8], 16)
        scored.append((key, len(runs(text)), weight, weight + math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 2**32))), len(split(text)) >= 20))
    order = sorted((s for s in scored if s[4]), key=lambda s: (-s[3], s[0] is not None, s[0] or 0))
    found = resampling.resample(odd_documents, spark.createDataFrame([(t,) for t in target], "text string"), percent=20).collect()
    assert Counter((r.doc.doc_id, r.n_features, r.weight, r.score) for r in found) == Counter(s[:4] for s in scored)
    assert sorted(r["rank"] for r in found if r["rank"]) == list(range(1, len(order) * 20 // 100 + 1))
    assert [(r.doc.doc_id, r.score) for r in sorted((r for r in found if r["rank"]), key=lambda r: r["rank"])] == [(s[0], s[3]) for s in order[:len(order) * 20 // 100]]


def test_resampling_without_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert resampling.resample(docs, docs).isEmpty()
