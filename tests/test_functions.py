"""Column expressions on hand-picked odd values: boundaries, ties, dirt and NULLs."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from pricedex.functions import scalars as S


def _one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize("text,want", [
    ("2024 March", dt.date(2024, 3, 1)),
    ("2024 march", dt.date(2024, 3, 1)),
    ("2024 Mar", dt.date(2024, 3, 1)),
    (" 2024  March ", dt.date(2024, 3, 1)),
    ("1998 MAY", dt.date(1998, 5, 1)),
    ("2024\tDec", dt.date(2024, 12, 1)),
    ("2024M03", None),
    ("not a month", None),
    ("2024 Sept", None),
    ("24 March", None),
    ("March 2024", None),
    ("", None),
    (None, None),
])
def test_parse_month(spark, text, want):
    assert _one(spark, S.parse_month, text) == want


@pytest.mark.parametrize("text,want", [
    ("101.2", True), ("0", True), ("007.50", True),
    ("..", False), ("", False), ("-", False), ("-1", False), (".5", False), ("1.", False),
    ("1e2", False), ("101,2", False), (" 101.2", False), ("101.2 ", False), (None, False),
])
def test_is_numeric_text(spark, text, want):
    assert _one(spark, S.is_numeric_text, text) is want


@pytest.mark.parametrize("text,value,overflow", [
    ("100.005", Decimal("100.01"), False),
    ("100.004999", Decimal("100.00"), False),
    ("1", Decimal("1.00"), False),
    ("0001.5", Decimal("1.50"), False),
    ("99999999.994", Decimal("99999999.99"), False),
    ("99999999.995", None, True),
    ("123456789012345678901234567890", None, True),
    ("0.0049999999999999999999", Decimal("0.00"), False),
])
def test_index_from_text(spark, text, value, overflow):
    row = spark.createDataFrame([(text,)], "v string").select(
        *[c.alias(n) for c, n in zip(S.index_from_text("v"), ["value", "overflow"])]).first()
    assert (row["value"], row["overflow"]) == (value, overflow)


@pytest.mark.parametrize("cur,prev,want", [
    ("100.50", "100.00", Decimal("0.50")),
    ("200.01", "200.00", Decimal("0.01")),    # 0.005 exactly: half away from zero
    ("199.99", "200.00", Decimal("-0.01")),   # -0.005 exactly
    ("100.00", "0.00", None),
    ("100.00", None, None),
    ("9999.99", "0.01", None),                # outside decimal(6,2)
    ("0.01", "100.00", Decimal("-99.99")),
])
def test_pct_change(spark, cur, prev, want):
    df = spark.createDataFrame([(cur, prev)], "c string, p string").select(
        S.pct_change(F.col("c").cast("decimal(10,2)"), F.col("p").cast("decimal(10,2)")).alias("r"))
    assert df.first()["r"] == want


@pytest.mark.parametrize("yoy,level", [
    (None, "No Data"), ("-0.01", "Deflation"), ("0", "Low"), ("2.00", "Low"), ("2.01", "Moderate"),
    ("5.00", "Moderate"), ("5.01", "High"), ("-999.99", "Deflation"),
])
def test_inflation_level(spark, yoy, level):
    assert _one(spark, lambda c: S.inflation_level(c.cast("decimal(6,2)")), yoy) == level


def test_rounded_mean_is_exact(spark):
    # 0.01 + 0.02 = 0.03 over 2 is 0.015, a tie that rounds away from zero.
    df = spark.createDataFrame([("0.01",), ("0.02",), (None,)], "v string").select(
        F.col("v").cast("decimal(6,2)").alias("v"))
    assert df.agg(S.rounded_mean("v", "decimal(6,2)").alias("m")).first()["m"] == Decimal("0.02")
    neg = spark.createDataFrame([("-0.01",), ("-0.02",)], "v string").select(F.col("v").cast("decimal(6,2)").alias("v"))
    assert neg.agg(S.rounded_mean("v", "decimal(6,2)").alias("m")).first()["m"] == Decimal("-0.02")


def test_same_text_ignores_case_and_accents_not_spaces(spark):
    label = "Consumer Price Index (Base Month December 2023 = 100)"
    for text, want in [(label.upper(), True), (label.replace("e", "é"), True), (label + " ", False), (None, False)]:
        assert _one(spark, lambda c: S.is_chosen_series(c), text) is want


def test_quarter_label(spark):
    assert _one(spark, S.quarter_label, dt.date(2022, 8, 1), "v date") == "2022-Q3"
    assert _one(spark, S.quarter_label, None, "v date") is None


def test_pct_change_equals_exact_fractions(spark):
    from fractions import Fraction
    import random

    rng = random.Random(7)
    pairs = [(rng.randint(0, 10**7), rng.randint(1, 10**7)) for _ in range(3000)]
    pairs += [(rng.randint(0, 10**10 - 1), rng.randint(1, 10**10 - 1)) for _ in range(3000)]
    pairs += [(b + b // 200, b) for b in range(200, 20000, 200)]  # exact ties of 0.5%
    rows = [(str(Decimal(a) / 100), str(Decimal(b) / 100)) for a, b in pairs]
    got = spark.createDataFrame(rows, "c string, p string").select(
        S.pct_change(F.col("c").cast("decimal(10,2)"), F.col("p").cast("decimal(10,2)")).alias("r")).collect()
    for (a, b), row in zip(pairs, got):
        x = Fraction(a - b, b) * 100
        q = (1 if x >= 0 else -1) * int(abs(x) * 100 + Fraction(1, 2))
        want = Decimal(q) / 100 if abs(q) <= 999999 else None
        assert row["r"] == want, (a, b)


def test_lookup_join_salted_path_equals_broadcast_path(spark):
    from pricedex.operators.joins import lookup_join

    # Made-up rows: one hot key holding most rows, a few cold ones, one key without a match.
    big = spark.createDataFrame([(i, "hot" if i % 10 else f"k{i % 7}") for i in range(2000)], "id long, key string")
    lookup = spark.createDataFrame([("hot", 1), ("k0", 2), ("k3", 3)], "key string, v int")
    small = lookup_join(big, lookup, ["key"], salt_by=["id"])
    salted = lookup_join(big, lookup, ["key"], salt_by=["id"], max_broadcast_rows=0, salt_buckets=8)
    want = sorted(tuple(r) for r in big.join(lookup, "key").select("id", "key", "v").collect())
    assert sorted(tuple(r) for r in small.select("id", "key", "v").collect()) == want
    assert sorted(tuple(r) for r in salted.select("id", "key", "v").collect()) == want
