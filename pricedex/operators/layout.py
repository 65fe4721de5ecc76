"""File layout of tables that are read by either of two columns.

Sorting by one column lets a filter on it skip files, but leaves a filter on the other to read them all. Here both ranges
are cut into bands of equally many rows and the bits of the two band numbers are interleaved (a Z-order), so each file covers a
narrow range of both columns. A filter on one of them then reads about the square root of the number of files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of a band number: each column is cut into two to this power bands.
BITS = 4


def _band(column: str, edges: list[float]) -> Column:
    """How many of the edges a value lies above; null counts as the lowest."""
    return sum((F.when(F.col(column) > edge, 1).otherwise(0) for edge in edges), F.lit(0))


def interleaved(df: DataFrame, first: str, second: str, files: int) -> DataFrame:
    """``df`` dealt over ``files`` partitions so that each holds a narrow range of both columns, sorted by them."""
    steps = [i / 2 ** BITS for i in range(1, 2 ** BITS)]
    bands = [_band(c, sorted(set(edges))) for c, edges in zip((first, second), df.approxQuantile([first, second], steps, 0.005), strict=True)]
    order = sum((F.shiftleft(F.shiftright(band, bit).bitwiseAND(F.lit(1)), 2 * bit + 1 - k) for k, band in enumerate(bands) for bit in range(BITS)), F.lit(0))
    return df.repartitionByRange(files, order, first, second).sortWithinPartitions(first, second)
