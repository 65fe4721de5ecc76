"""Integrity checks of the warehouse: keys, references, domains, gaps and the data-quality panel.

Each check is an aggregation or an anti-join over whole tables; the dimension tables that are
bounded by the calendar are broadcast, every other side is left to the planner. Results are
small (one row per violating value or per rule).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricedex.functions import scalars as S
from pricedex.operators import summary as SM

NEGATIVE_MESSAGE = "Index value cannot be negative"
LOAD_TYPES = ["FULL", "INCREMENTAL"]
STATUSES = ["SUCCESS", "FAILED", "PARTIAL"]

# Declared text lengths of the landed export lines, in characters.
EXPORT_LENGTHS = [
    ("label_length", "statistic_label", 200),
    ("group_length", "commodity_group", 150),
    ("month_length", "month_year_text", 20),
    ("unit_length", "unit", 50),
    ("value_length", "value_text", 50),
    ("source_length", "source_system", 50),
]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def non_negative(facts: DataFrame, summary: DataFrame) -> DataFrame:
    def neg(df: DataFrame, name: str) -> DataFrame:
        return df.filter(F.col("index_value") < 0).select(
            F.lit(name).alias("table_name"), "date_id", "group_id", "index_value",
            F.lit(NEGATIVE_MESSAGE).alias("message"),
        )

    return neg(facts, "cpi_facts").unionByName(neg(summary, "cpi_summary"))


def _duplicates(df: DataFrame, table: str, cols: list[str], parts: list[Column]) -> DataFrame:
    keyed = df.select(*[p.alias(c) for p, c in zip(parts, cols)])
    keyed = keyed.filter(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols]))
    text = F.concat_ws(",", *[F.col(c).cast("string") for c in cols])
    return (
        keyed.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .filter(F.col("n_rows") >= 2)
        .select(F.lit(table).alias("table_name"), F.lit(",".join(cols)).alias("key_columns"),
                text.alias("key_text"), "n_rows")
    )


def _duplicate_names(groups: DataFrame) -> DataFrame:
    """Group names equal when case and accents are ignored; shown as the smallest spelling, lower-cased."""
    named = groups.filter(F.col("group_name").isNotNull())
    return (
        named.groupBy(S.folded("group_name").alias("_name"))
        .agg(F.count(F.lit(1)).alias("n_rows"), F.min("group_name").alias("_shown"))
        .filter(F.col("n_rows") >= 2)
        .select(F.lit("cpi_groups").alias("table_name"), F.lit("group_name").alias("key_columns"),
                F.lower("_shown").alias("key_text"), "n_rows")
    )


def unique_keys(facts: DataFrame, summary: DataFrame, months: DataFrame, groups: DataFrame,
                log: DataFrame) -> DataFrame:
    """Every primary or unique key value held by two or more rows."""
    c = F.col
    return _union([
        _duplicates(facts, "cpi_facts", ["record_id"], [c("record_id")]),
        _duplicates(facts, "cpi_facts", ["date_id", "group_id"], [c("date_id"), c("group_id")]),
        _duplicates(summary, "cpi_summary", ["date_id", "group_id"], [c("date_id"), c("group_id")]),
        _duplicates(months, "cpi_months", ["date_id"], [c("date_id")]),
        _duplicates(months, "cpi_months", ["full_date"], [F.date_format("full_date", "yyyy-MM-dd")]),
        _duplicates(groups, "cpi_groups", ["group_id"], [c("group_id")]),
        _duplicate_names(groups),
        _duplicates(log, "cpi_load_log", ["log_id"], [c("log_id")]),
    ])


def references(facts: DataFrame, summary: DataFrame, months: DataFrame, groups: DataFrame,
               log: DataFrame) -> DataFrame:
    """Child values pointing to no parent row, with the number of child rows holding each."""
    def orphans(child: DataFrame, table: str, col: str, parent: DataFrame, pcol: str) -> DataFrame:
        keys = parent.select(F.col(pcol).alias(col)).filter(F.col(col).isNotNull()).distinct()
        return (
            child.filter(F.col(col).isNotNull())
            .join(keys, col, "left_anti")
            .groupBy(col)
            .agg(F.count(F.lit(1)).alias("n_rows"))
            .select(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"),
                    F.col(col).cast("long").alias("missing_value"), "n_rows")
        )

    return _union([
        orphans(facts, "cpi_facts", "date_id", months, "date_id"),
        orphans(facts, "cpi_facts", "group_id", groups, "group_id"),
        orphans(facts, "cpi_facts", "batch_id", log, "log_id"),
        orphans(summary, "cpi_summary", "date_id", months, "date_id"),
        orphans(summary, "cpi_summary", "group_id", groups, "group_id"),
    ])


def _rules(df: DataFrame, rules: list[tuple[str, Column]]) -> DataFrame:
    counts = df.agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(name) for name, cond in rules])
    stack = ", ".join(f"'{name}', `{name}`" for name, _ in rules)
    return counts.select(F.expr(f"stack({len(rules)}, {stack}) as (rule_name, n_violations)"))


def domains(lines: DataFrame, groups: DataFrame, log: DataFrame, facts: DataFrame) -> DataFrame:
    """Violations of declared text lengths, enumerations and NOT NULL rules, one row per rule."""
    line_rules = [(name, F.char_length(col) > n) for name, col, n in EXPORT_LENGTHS]
    group_rules = [
        ("group_name_length", F.char_length("group_name") > 150),
        ("group_category_domain", ~F.col("group_category").isin(S.GROUP_CATEGORIES)),
    ]
    log_rules = [
        ("load_type_domain", ~F.col("load_type").isin(LOAD_TYPES)),
        ("status_domain", ~F.col("status").isin(STATUSES)),
        ("error_message_length", F.char_length("error_message") > 500),
    ]
    fact_rules = [("batch_id_not_null", F.col("batch_id").isNull())]
    return _union([
        _rules(lines, line_rules), _rules(groups, group_rules), _rules(log, log_rules), _rules(facts, fact_rules)
    ])


def missing_months(facts: DataFrame, months: DataFrame) -> DataFrame:
    """Calendar months strictly between a group's first and last fact month that hold no fact.

    Each group expands to its own span of months with ``sequence``; a span is bounded by the
    calendar, so no group's expansion can grow with the data.
    """
    dated = facts.filter(F.col("group_id").isNotNull()).join(
        F.broadcast(months.select("date_id", "full_date")), "date_id"
    ).select("group_id", "full_date")
    spans = dated.groupBy("group_id").agg(F.min("full_date").alias("lo"), F.max("full_date").alias("hi"))
    every = spans.filter(F.months_between("hi", "lo") >= 2).select(
        "group_id",
        F.explode(F.sequence(F.add_months("lo", 1), F.add_months("hi", -1), F.expr("interval 1 month"))).alias(
            "full_date"
        ),
    )
    return every.join(dated, ["group_id", "full_date"], "left_anti")


def data_quality(facts: DataFrame, summary: DataFrame, months: DataFrame, groups: DataFrame,
                 log: DataFrame) -> DataFrame:
    """One violation count per warehouse check."""
    refs = references(facts, summary, months, groups, log).filter(F.col("table_name") == "cpi_facts")
    orphans = refs.replace({"date_id": "orphan_dates", "group_id": "orphan_groups", "batch_id": "orphan_batches"}, subset=["column_name"])
    dup = (
        facts.filter(F.col("date_id").isNotNull() & F.col("group_id").isNotNull())
        .groupBy("date_id", "group_id").count().filter(F.col("count") >= 2)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    measures = _rules(facts, [("null_index", F.col("index_value").isNull()), ("negative_index", F.col("index_value") < 0)])
    gaps = missing_months(facts, months).agg(F.count(F.lit(1)).alias("n"))
    drift = SM.drift(facts, summary).groupBy(F.concat(F.lit("summary_"), "kind").alias("check_name")).agg(F.count(F.lit(1)).alias("n"))
    parts = [
        dup.select(F.lit("duplicate_fact_keys").alias("check_name"), "n"),
        orphans.groupBy(F.col("column_name").alias("check_name")).agg(F.sum("n_rows").alias("n")),
        measures.select(F.col("rule_name").alias("check_name"), F.col("n_violations").alias("n")),
        gaps.select(F.lit("missing_months").alias("check_name"), "n"),
        drift,
    ]
    found = _union(parts)
    all_checks = facts.sparkSession.createDataFrame([(n,) for n in CHECKS], "check_name string")
    return all_checks.join(found, "check_name", "left").select(
        "check_name", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n_violations")
    )


CHECKS = [
    "duplicate_fact_keys", "orphan_dates", "orphan_groups", "orphan_batches", "null_index",
    "negative_index", "missing_months", "summary_missing", "summary_extra", "summary_mismatch",
]
