"""Typed schemas of the warehouse tables and the landed exports, and their Parquet I/O.

Every table lives as ``<root>/<name>.parquet``. Readers always pass the declared schema,
so no Spark job is spent on schema inference and a drifted file fails loudly instead of
silently changing types downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

INDEX_TYPE = T.DecimalType(10, 2)
CHANGE_TYPE = T.DecimalType(6, 2)

EXPORT_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType(), False),
        T.StructField("line_no", T.LongType(), False),
        T.StructField("statistic_label", T.StringType()),
        T.StructField("month_year_text", T.StringType()),
        T.StructField("commodity_group", T.StringType()),
        T.StructField("unit", T.StringType()),
        T.StructField("value_text", T.StringType()),
        T.StructField("source_system", T.StringType(), False),
        T.StructField("exported_at", T.TimestampType(), False),
        T.StructField("landed_at", T.TimestampType(), False),
    ]
)

CSV_FILES = T.StructType(
    [
        T.StructField("file_name", T.StringType(), False),
        T.StructField("landed_at", T.TimestampType(), False),
        T.StructField("csv_text", T.StringType(), False),
    ]
)

GROUPS = T.StructType(
    [
        T.StructField("group_id", T.LongType(), False),
        T.StructField("group_name", T.StringType()),
        T.StructField("group_category", T.StringType()),
    ]
)

MONTHS = T.StructType(
    [
        T.StructField("date_id", T.LongType(), False),
        T.StructField("full_date", T.DateType(), False),
        T.StructField("month_num", T.IntegerType(), False),
        T.StructField("month_name", T.StringType(), False),
        T.StructField("quarter", T.IntegerType(), False),
        T.StructField("year", T.IntegerType(), False),
        T.StructField("is_year_start", T.BooleanType(), False),
    ]
)

FACTS = T.StructType(
    [
        T.StructField("record_id", T.LongType(), False),
        T.StructField("batch_id", T.LongType(), False),
        T.StructField("date_id", T.LongType()),
        T.StructField("group_id", T.LongType()),
        T.StructField("index_value", INDEX_TYPE),
        T.StructField("mom_change", CHANGE_TYPE),
        T.StructField("yoy_change", CHANGE_TYPE),
        T.StructField("load_timestamp", T.TimestampType()),
    ]
)

SUMMARY = T.StructType(
    [
        T.StructField("date_id", T.LongType(), False),
        T.StructField("group_id", T.LongType(), False),
        T.StructField("index_value", INDEX_TYPE),
        T.StructField("mom_change", CHANGE_TYPE),
        T.StructField("yoy_change", CHANGE_TYPE),
        T.StructField("last_updated", T.TimestampType()),
    ]
)

LOAD_LOG = T.StructType(
    [
        T.StructField("log_id", T.LongType(), False),
        T.StructField("load_type", T.StringType()),
        T.StructField("rows_inserted", T.LongType()),
        T.StructField("rows_updated", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("completed_at", T.TimestampType()),
        T.StructField("error_message", T.StringType()),
    ]
)

STAGING = T.StructType(
    [
        T.StructField("staging_id", T.LongType(), False),
        T.StructField("source_system", T.StringType()),
        T.StructField("statistic_label", T.StringType()),
        T.StructField("commodity_group", T.StringType()),
        T.StructField("month_year_text", T.StringType()),
        T.StructField("unit", T.StringType()),
        T.StructField("value_text", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

QUARANTINE = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("reason", T.StringType()),
        T.StructField("commodity_group", T.StringType()),
        T.StructField("month_year_text", T.StringType()),
        T.StructField("value_text", T.StringType()),
    ]
)

# Declared text lengths of staging and how many staged values exceed each one.
STAGING_CHECKS = T.StructType(
    [
        T.StructField("column_name", T.StringType()),
        T.StructField("max_length", T.IntegerType()),
        T.StructField("n_violations", T.LongType()),
    ]
)

# Which delivery each load batch ran, so that a replayed delivery is recognised, and its first and last line
# number and how many it had, so that a part of it that lands later is not taken for a replay. Ledgers
# written before the count was kept have a null there.
DELIVERIES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("rows_inserted", T.LongType()),
        T.StructField("first_line", T.LongType()),
        T.StructField("last_line", T.LongType()),
        T.StructField("line_count", T.LongType()),
    ]
)

# Lines of the landed CSV files as the loader reads them.
CSV_LINES = T.StructType([f for f in EXPORT_LINES.fields if f.name not in ("source_system", "exported_at")])

# Months that newly rose above the alert threshold, for the notifier.
NEW_ALERTS = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("full_date", T.DateType()),
        T.StructField("group_id", T.LongType()),
        T.StructField("group_name", T.StringType()),
        T.StructField("yoy_change", CHANGE_TYPE),
        T.StructField("earlier_yoy", CHANGE_TYPE),
        T.StructField("found_at", T.TimestampType()),
    ]
)

# Tables that exist in a landed seed folder; the others start empty.
LANDED = {"cpi_export_lines", "cpi_csv_files", "cpi_groups", "cpi_months", "cpi_facts", "cpi_summary",
          "cpi_load_log"}

SCHEMAS: dict[str, T.StructType] = {
    "cpi_export_lines": EXPORT_LINES,
    "cpi_csv_files": CSV_FILES,
    "cpi_groups": GROUPS,
    "cpi_months": MONTHS,
    "cpi_facts": FACTS,
    "cpi_summary": SUMMARY,
    "cpi_load_log": LOAD_LOG,
    "cpi_staging": STAGING,
    "cpi_staging_checks": STAGING_CHECKS,
    "cpi_quarantine": QUARANTINE,
    "cpi_deliveries": DELIVERIES,
    "cpi_csv_lines": CSV_LINES,
    "cpi_new_alerts": NEW_ALERTS,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one table with its declared schema (nullability is relaxed by Spark on read)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def write_table(df: DataFrame, root: str, name: str, mode: str = "overwrite") -> None:
    """Write one table; the columns are put in declared order and cast to declared types."""
    schema = SCHEMAS[name]
    df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields]).write.mode(
        mode
    ).parquet(table_path(root, name))


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([], SCHEMAS[name])
