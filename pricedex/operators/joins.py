"""Joining a large relation to a lookup relation whose size is only known at run time.

The lookup side is materialised and counted first. When it holds at most ``max_broadcast_rows``
rows it is broadcast, so the large side is not shuffled at all. Beyond that bound both sides are
shuffled, and the large side is salted so that one hot key cannot pile its rows into a single
task. The lookup rows are repeated once per salt value. The salt is a hash of columns of the
large side, so a recomputed partition gets the same salt after an executor is lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricedex.sources.store import checkpoint_root

MAX_BROADCAST_ROWS = 1_000_000
SALT_BUCKETS = 64


def lookup_join(big: DataFrame, lookup: DataFrame, on: list[str], salt_by: list[str], how: str = "inner",
                max_broadcast_rows: int = MAX_BROADCAST_ROWS, salt_buckets: int = SALT_BUCKETS) -> DataFrame:
    """``big`` joined to ``lookup`` on the columns ``on``, where ``lookup`` holds at most one row per key."""
    checkpoint_root(lookup.sparkSession)
    lookup = lookup.checkpoint(eager=True)
    if lookup.count() <= max_broadcast_rows:
        return big.join(F.broadcast(lookup), on, how)
    salt = F.pmod(F.xxhash64(*salt_by), F.lit(salt_buckets)).cast("int")
    salted_big = big.withColumn("_salt", salt)
    salted_lookup = lookup.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1))))
    return salted_big.join(salted_lookup, [*on, "_salt"], how).drop("_salt")
