"""Raw CSV export files as landed: parsing into positional text rows, and staging them.

A landed file is one row of ``cpi_csv_files`` holding the whole text. Parsing stays in the JVM:
the text is split into lines, each line is exploded with its position, and the fields are
pulled out with one regular expression that knows the quoting rules. A file's lines are
produced inside the task that reads it, so the work spreads with the number of files and a
file's size is the only thing one task ever holds.

Quoting: fields are separated by commas; a field enclosed in double quotes may contain commas
and doubled quotes (one quote each); an unquoted ``\\N`` is NULL and ``""`` an empty string.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FIELDS = ["statistic_label", "month_year_text", "commodity_group", "unit", "value_text"]

# One field with the comma before it: a quoted field with doubled inner quotes, or bare text. The
# possessive quantifiers keep nothing to go back to, so a field may be of any length.
FIELD_PATTERN = r',("(?:[^"]++|"")*+"|[^,"]*+)'
BOM = "﻿"


def _field(raw: Column) -> Column:
    quoted = raw.startswith('"')
    inner = F.regexp_replace(F.substring(raw, 2, F.char_length(raw) - 2), '""', '"')
    return F.when(raw.isNull(), F.lit(None)).when(quoted, inner).when(raw == F.lit("\\N"), F.lit(None)).otherwise(raw)


def parse_csv_files(files: DataFrame) -> DataFrame:
    """One row per data line: file_name, line_no (header = 1) and the five fields by position."""
    text = F.regexp_replace(F.col("csv_text"), f"^{BOM}", "")
    # Lines end in CRLF; a bare line feed is part of a field. The split array is computed once per file; each exploded line only refers to it, so a
    # file's text is never scanned again per line.
    split = files.select("file_name", "landed_at", F.split(text, "\r\n").alias("_lines"))
    lines = split.select(
        "file_name",
        "landed_at",
        F.posexplode("_lines").alias("pos", "line"),
        F.size("_lines").alias("n_parts"),
    )
    data = lines.filter((F.col("pos") > 0) & ~((F.col("pos") == F.col("n_parts") - 1) & (F.col("line") == "")))
    parts = F.regexp_extract_all(F.concat(F.lit(","), F.col("line")), F.lit(FIELD_PATTERN), 1)
    with_parts = data.withColumn("_parts", parts)
    return with_parts.select(
        "file_name",
        (F.col("pos") + 1).cast("long").alias("line_no"),
        *[_field(F.try_element_at("_parts", F.lit(i + 1))).alias(name) for i, name in enumerate(FIELDS)],
        "landed_at",
    )


def csv_ingest(files: DataFrame) -> DataFrame:
    return parse_csv_files(files).select("file_name", "line_no", *FIELDS)


# Declared text lengths of a staged row, in characters.
STAGING_LENGTHS = {
    "source_system": 50, "statistic_label": 200, "commodity_group": 150,
    "month_year_text": 20, "unit": 50, "value_text": 50,
}


def staged_rows(files: DataFrame, source_system: str, now: dt.datetime) -> DataFrame:
    """The staging table's rows: a unique row id, the source tag, the five fields and the load time.

    The row id is unique across partitions without any global ordering step.
    """
    parsed = parse_csv_files(files)
    return parsed.select(
        F.monotonically_increasing_id().alias("staging_id"),
        F.lit(source_system).alias("source_system"),
        "statistic_label",
        "commodity_group",
        "month_year_text",
        "unit",
        "value_text",
        F.lit(now).cast("timestamp").alias("loaded_at"),
    )


def staging_length_violations(staged: DataFrame) -> DataFrame:
    """Rows of staging whose text is longer than declared, per column."""
    counts = staged.agg(*[F.count_if(F.char_length(c) > n).alias(c) for c, n in STAGING_LENGTHS.items()])
    stack = ", ".join(f"'{c}', {n}, `{c}`" for c, n in STAGING_LENGTHS.items())
    return counts.select(F.expr(f"stack({len(STAGING_LENGTHS)}, {stack}) as (column_name, max_length, n_violations)"))
