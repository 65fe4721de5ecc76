"""Rows made up for the tests of the corpus operators."""

from __future__ import annotations

import os
import random
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))


def words(rng: random.Random, n: int, vocabulary: int = 400) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}{'.' * (rng.random() < 0.1)}" for _ in range(n)]


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Null and empty texts, null and repeated ids, repeated rows, near copies, and columns named like results."""
    rng = random.Random(7)
    base = [words(rng, rng.choice([3, 12, 40, 90, 200, 700])) for _ in range(60)]
    texts: list[str | None] = [" ".join(b) for b in base]
    for b in base[:25]:
        for edits in (1, 2, 6, 20):
            copy = list(b)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = f"new{rng.randrange(10**6)}"
            texts.append(("\n" if edits == 2 else "  ").join(copy))
    texts += [None, None, "", "", " ", "\t\n", "Un", "été   déjà vu", "Aa bB", "aA  Bb", texts[0], texts[1].replace(" ", "  ") + " ", "x" * 5000]
    rows = [(i, t, "en", "s", i % 3 / 2) for i, t in enumerate(texts)]
    rows += [rows[0], rows[0], (5, "another text under a number in use", "en", "s", 0.0), (None, texts[2], "en", None, None), (None, None, None, None, None)]
    rng.shuffle(rows)
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, kept string, score double").repartition(5)
