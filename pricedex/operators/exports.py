"""Operators over landed export lines: the load rules, key resolution and landing-zone profiles.

An export line passes the load rules when it belongs to the chosen series, its value is a plain
number, its group spelling names a known group and its month text parses. Every operator here is
one declarative plan over the whole line table; the month dimension is broadcast (one row per
calendar month, so its size is bounded by the calendar), and the group spelling map is joined on
the exact spelling so that adaptive execution can broadcast it when it is measured small.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricedex.functions import scalars as S
from pricedex.operators.joins import lookup_join
from pricedex.operators.numbering import number_rows

DELIVERY = ["file_name", "landed_at"]
LINE_KEY = ["file_name", "landed_at", "line_no"]


def series_filter(lines: DataFrame, label: str = S.CHOSEN_LABEL) -> DataFrame:
    """Lines of one statistic label, compared ignoring case and accents; repeats stay."""
    return lines.filter(S.is_chosen_series("statistic_label", label))


def numeric_filter(lines: DataFrame) -> DataFrame:
    """Lines whose value text is a plain unsigned decimal number; repeats stay."""
    return lines.filter(S.is_numeric_text("value_text"))


def group_spellings(lines: DataFrame, groups: DataFrame) -> DataFrame:
    """Every distinct group spelling with the group it names (or NULL) and its line count.

    The spellings are aggregated first (partial aggregation before the shuffle), so the
    case- and accent-insensitive match only ever joins two small relations.
    """
    spellings = (
        lines.filter(F.col("commodity_group").isNotNull())
        .groupBy("commodity_group")
        .agg(F.count(F.lit(1)).alias("n_lines"))
    )
    names = groups.filter(F.col("group_name").isNotNull()).select(
        F.col("group_id"), S.folded("group_name").alias("_name")
    )
    matched = spellings.join(names, S.folded(spellings["commodity_group"]) == names["_name"], "left")
    return matched.select("commodity_group", "group_id", "n_lines")


def with_group_id(lines: DataFrame, groups: DataFrame, spellings_from: DataFrame | None = None) -> DataFrame:
    """Inner join of lines to the group they name; unknown and NULL spellings drop out.

    The spelling map is built from ``spellings_from`` (default: ``lines``); passing the unfiltered
    line table lets that scan read the one column it needs instead of repeating the filters.
    """
    source = lines if spellings_from is None else spellings_from
    spelling_map = group_spellings(source, groups).filter(F.col("group_id").isNotNull()).select(
        "commodity_group", "group_id"
    )
    return lookup_join(lines, spelling_map, ["commodity_group"], salt_by=LINE_KEY)


def with_month(lines: DataFrame, col: str = "full_date") -> DataFrame:
    return lines.withColumn(col, S.parse_month("month_year_text"))


def with_index(lines: DataFrame) -> DataFrame:
    value, overflow = S.index_from_text("value_text")
    return lines.withColumns({"index_value": value, "overflow": overflow})


def loadable_lines(lines: DataFrame, groups: DataFrame, label: str = S.CHOSEN_LABEL) -> DataFrame:
    """Lines passing every load rule, with full_date, group_id, index_value and overflow."""
    kept = numeric_filter(series_filter(lines, label))
    kept = with_month(kept).filter(F.col("full_date").isNotNull())
    return with_index(with_group_id(kept, groups, spellings_from=lines))


def attach_date_id(lines: DataFrame, months: DataFrame) -> DataFrame:
    """Inner join on full_date to the month dimension (broadcast: bounded by the calendar)."""
    dim = months.filter(F.col("full_date").isNotNull()).select("full_date", "date_id")
    return lines.join(F.broadcast(dim), "full_date", "inner")


#: Bits of a line number in the single number that tells a line's place.
LINE_BITS = 32


def export_order(source: DataFrame, by: list[str]) -> DataFrame:
    """The exports of ``source`` numbered in the order of the columns ``by``, which tell them apart: ``by`` and ``_order``."""
    return number_rows(source.select(*by).distinct(), [F.col(c) for c in by], "_order")


def placed(lines: DataFrame, order: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of the lines and ``_at``, a number that follows ``order`` (see :func:`export_order`) and the line number.

    Comparing lines by one number instead of several texts keeps an aggregation over them a hash aggregation.
    """
    by = [c for c in order.columns if c != "_order"]
    ranked = lookup_join(lines.select(*by, "line_no", *columns), order, by, salt_by=["line_no"])
    return ranked.select(*columns, (F.shiftleft("_order", LINE_BITS) + F.col("line_no")).alias("_at"))


def latest_values(lines: DataFrame, source: DataFrame, keys: list[str], value: str = "index_value") -> DataFrame:
    """Per key, the value of the line published last: by exported_at, then landed_at, file_name and line_no. ``source`` is
    the table that ``lines`` were chosen from."""
    order = export_order(source, ["exported_at", "landed_at", "file_name"])
    return placed(lines, order, [value, *keys]).groupBy(*keys).agg(F.max_by(value, "_at").alias(value))


def other_base_values(lines: DataFrame, groups: DataFrame) -> DataFrame:
    """Latest index values of every published series by base year: full_date, group_id, base_year, index_value."""
    head, tail = S.CHOSEN_LABEL.split("2023")
    year = F.regexp_extract("statistic_label", r"([0-9]{4}) *= *100\)$", 1)
    of_year = lines.filter(year != "").withColumn("base_year", year.cast("int")).filter(
        S.folded("statistic_label") == F.concat(F.lit(head), year, F.lit(tail)))
    kept = with_month(numeric_filter(of_year)).filter(F.col("full_date").isNotNull())
    valued = with_index(with_group_id(kept, groups, spellings_from=lines)).filter(~F.col("overflow"))
    return latest_values(valued, lines, ["full_date", "group_id", "base_year"])


def recover_from_other_bases(lines: DataFrame, groups: DataFrame, months: DataFrame, facts: DataFrame, base_month: dt.date) -> DataFrame:
    """Months that are published on other index bases only, rebased so that ``base_month`` is 100.

    A (month, group) is recovered if it has no fact and no value on the base of ``base_month``'s year, and if a series that holds it also
    holds the group's ``base_month``, above zero. Of several such series, the one with the latest base year is taken.
    """
    values = other_base_values(lines, groups).checkpoint(eager=True)
    key = ["full_date", "group_id"]
    held = facts.join(F.broadcast(months.select("date_id", "full_date")), "date_id").select(*key).unionByName(
        values.filter(F.col("base_year") == base_month.year).select(*key)).distinct()
    bases = values.filter((F.col("full_date") == F.lit(base_month)) & (F.col("index_value") > 0)).select(
        "group_id", "base_year", F.col("index_value").alias("base_index"))
    candidates = values.filter(F.col("base_year") != base_month.year).join(bases, ["group_id", "base_year"]).join(held, key, "left_anti")
    best = candidates.groupBy(*key).agg(F.max("base_year").alias("base_year"), *[F.max_by(c, "base_year").alias(c) for c in ("index_value", "base_index")])
    return best.select(*key, "base_year", F.col("index_value").alias("published_index"), S.rebased("index_value", "base_index").alias("index_value"))


def published_changes(lines: DataFrame, groups: DataFrame, months: DataFrame) -> DataFrame:
    """Latest % changes that the publisher states: date_id, full_date, group_id, horizon (1 or 12 months), published_change."""
    horizon = F.coalesce(*[F.when(S.is_chosen_series(label=label), n) for n, label in S.CHANGE_LABELS.items()])
    stated = lines.withColumn("horizon", horizon).filter(F.col("horizon").isNotNull())
    stated = stated.withColumn("published_change", S.change_from_text("value_text")).filter(F.col("published_change").isNotNull())
    known = attach_date_id(with_group_id(with_month(stated), groups, spellings_from=lines), months)
    return latest_values(known, lines, ["date_id", "full_date", "group_id", "horizon"], "published_change")


def resolve_keys(lines: DataFrame, groups: DataFrame, months: DataFrame) -> DataFrame:
    """Loadable lines of the chosen series with their month and group keys; repeats kept."""
    resolved = attach_date_id(loadable_lines(lines, groups), months)
    return resolved.select("file_name", "line_no", "landed_at", "date_id", "group_id", "index_value")


def new_rows(lines: DataFrame, groups: DataFrame, months: DataFrame, facts: DataFrame) -> DataFrame:
    """Resolved (month, group) keys the fact table does not hold yet, with line and value counts.

    Lines are counted per key and value first, so the facts meet a few rows per key, however many exports repeat it.
    """
    held = facts.select("date_id", "group_id").filter(
        F.col("date_id").isNotNull() & F.col("group_id").isNotNull()
    )
    values = resolve_keys(lines, groups, months).groupBy("date_id", "group_id", "index_value").agg(F.count(F.lit(1)).alias("_n"))
    return values.join(held, ["date_id", "group_id"], "left_anti").groupBy("date_id", "group_id").agg(
        F.sum("_n").alias("n_lines"), F.count("index_value").alias("n_values")
    )


# Record ids of new facts: a fixed-width slot per group leaves room for every month of
# years 0-9999 (fewer than 2**17 months), so group and month map to distinct ids.
MONTH_SLOTS = 1 << 17


def record_id_for(base: F.Column, full_date: str | F.Column, group_id: str | F.Column) -> F.Column:
    """Deterministic id from the natural key, above ``base`` (the largest id already used)."""
    gid = F.col(group_id) if isinstance(group_id, str) else group_id
    return base + 1 + gid * MONTH_SLOTS + S.month_index(full_date)


def one_row_join(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a single-row aggregate to every row (a one-row broadcast hash join)."""
    return df.withColumn("_one", F.lit(1)).join(
        F.broadcast(one_row.withColumn("_one", F.lit(1))), "_one"
    ).drop("_one")


def surrogate_keys(lines: DataFrame, groups: DataFrame, months: DataFrame, facts: DataFrame) -> DataFrame:
    """A stable record id for every new (full_date, group_id) of the loadable lines.

    Ids depend only on the key and on the largest existing record id, never on row order or
    partitioning, and no global sort is needed.
    """
    held = facts.join(F.broadcast(months.select("date_id", "full_date")), "date_id").select(
        "full_date", "group_id"
    )
    keys = (
        loadable_lines(lines, groups)
        .select("full_date", "group_id")
        .distinct()
        .join(held, ["full_date", "group_id"], "left_anti")
    )
    top = facts.agg(F.coalesce(F.max("record_id"), F.lit(0)).cast("long").alias("_base"))
    return one_row_join(keys, top).select(
        "full_date", "group_id", record_id_for(F.col("_base"), "full_date", "group_id").alias("record_id")
    )


def parsed_months(lines: DataFrame) -> DataFrame:
    """Distinct months that any line's month text names, over all labels.

    """
    texts = lines.groupBy("month_year_text").agg(F.count(F.lit(1)).alias("_n"))
    # Parsing under the count keeps it above the first aggregate: the optimizer would otherwise
    # fold both aggregates into one and parse every line instead of every distinct text.
    month = F.when(F.col("_n") > 0, S.parse_month("month_year_text"))
    return texts.select(month.alias("full_date")).filter(F.col("full_date").isNotNull()).distinct()


def parse_month_table(lines: DataFrame) -> DataFrame:
    """One row per distinct non-NULL month text with the month it names, or NULL."""
    texts = lines.select("month_year_text").filter(F.col("month_year_text").isNotNull()).distinct()
    return texts.withColumn("full_date", S.parse_month("month_year_text"))


def calendar_parts(lines: DataFrame) -> DataFrame:
    months = parsed_months(lines)
    return months.withColumns(S.calendar_columns("full_date")).select(
        "full_date", "month_num", "month_name", "quarter", "year", "is_year_start"
    )


MONTH_COLUMNS = ["date_id", "full_date", "month_num", "month_name", "quarter", "year", "is_year_start"]


def date_dim_build(lines: DataFrame) -> DataFrame:
    """A month dimension from scratch; date_id is the month count since year 0, so it rises with
    the month and is stable across rebuilds without a global sort."""
    return calendar_parts(lines).withColumn("date_id", S.month_index("full_date")).select(*MONTH_COLUMNS)


def date_dim_extend(months: DataFrame, lines: DataFrame) -> DataFrame:
    """Add months named by the lines but absent from the dimension, with consecutive ids above the
    current maximum in month order; existing rows are unchanged.

    The numbering window runs over the new months only, which the calendar bounds to a handful
    of rows per load.
    """
    fresh = parsed_months(lines).join(months.select("full_date"), "full_date", "left_anti")
    top = months.agg(F.coalesce(F.max("date_id"), F.lit(0)).cast("long").alias("_top"))
    numbered = one_row_join(fresh, top).withColumn(
        "date_id", F.col("_top") + F.row_number().over(Window.orderBy("full_date"))
    )
    added = numbered.withColumns(S.calendar_columns("full_date")).select(*MONTH_COLUMNS)
    return months.select(*MONTH_COLUMNS).unionByName(added)


def parse_index_values(lines: DataFrame) -> DataFrame:
    texts = lines.select("value_text").filter(S.is_numeric_text("value_text")).distinct()
    value, overflow = S.index_from_text("value_text")
    return texts.select("value_text", value.alias("index_value"), overflow.alias("overflow"))


def distinct_labels(lines: DataFrame) -> DataFrame:
    """Each exact statistic label (NULL included) with its lines and deliveries."""
    return _spelling_profile(lines, "statistic_label")


def distinct_group_spellings(lines: DataFrame) -> DataFrame:
    """Each exact group spelling (NULL included) with its lines and deliveries."""
    return _spelling_profile(lines, "commodity_group")


def _spelling_profile(lines: DataFrame, column: str) -> DataFrame:
    per_delivery = lines.groupBy(column, *DELIVERY).agg(F.count(F.lit(1)).alias("n"))
    return per_delivery.groupBy(column).agg(
        F.sum("n").alias("n_lines"), F.count(F.lit(1)).alias("n_deliveries")
    )


def preview(lines: DataFrame, n: int = 5) -> DataFrame:
    return lines.limit(n)


def export_profile(lines: DataFrame) -> DataFrame:
    """Size, series, groups and month range of each delivery (file_name, landed_at).

    Each distinct count is its own pre-aggregated shuffle, joined back on the delivery key (one
    row per delivery), instead of one aggregate that expands every line once per distinct
    count. Month texts are counted per delivery before they are parsed, so the parser runs once
    per distinct text of a delivery rather than once per line.
    """
    texts = lines.groupBy(*DELIVERY, "month_year_text").agg(F.count(F.lit(1)).alias("_n"))
    month = S.parse_month("month_year_text")
    sizes = texts.withColumn("_month", month).groupBy(*DELIVERY).agg(
        F.sum("_n").cast("long").alias("n_lines"),
        F.min("_month").alias("first_month"),
        F.max("_month").alias("last_month"),
        F.sum(F.when(F.col("_month").isNull(), F.col("_n")).otherwise(F.lit(0))).cast("long").alias("n_unparsed_months"),
    )

    def distinct_count(column: str, alias: str) -> DataFrame:
        seen = lines.select(*DELIVERY, column).filter(F.col(column).isNotNull()).distinct()
        return seen.groupBy(*DELIVERY).agg(F.count(F.lit(1)).alias(alias))

    profile = sizes
    for column, alias in [("line_no", "n_distinct_lines"), ("statistic_label", "n_labels"),
                          ("commodity_group", "n_groups")]:
        profile = profile.join(distinct_count(column, alias), DELIVERY, "left")
    return profile.select(
        *DELIVERY, "n_lines",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("n_distinct_lines", "n_labels", "n_groups")],
        "first_month", "last_month", "n_unparsed_months",
    )


STAGES = ["staged", "chosen_series", "numeric", "known_group", "valid_month", "new_key"]


def load_stage_counts(lines: DataFrame, groups: DataFrame, months: DataFrame, facts: DataFrame) -> DataFrame:
    """Lines surviving each successive load rule.

    Numeric lines of the chosen series are counted per spelling and month text before anything is joined, all
    others in two sums. So the joins see a few rows per month and group, however many lines there are.
    """
    spelling_map = group_spellings(lines, groups).select("commodity_group", "group_id")
    held = (
        facts.join(F.broadcast(months.select("date_id", "full_date")), "date_id")
        .select("full_date", "group_id")
        .filter(F.col("group_id").isNotNull())
        .distinct()
        .withColumn("_held", F.lit(True))
    )
    passed = F.when(S.is_chosen_series("statistic_label"), F.when(S.is_numeric_text("value_text"), 2).otherwise(1)).otherwise(0)
    numeric = F.col("_passed") == 2
    texts = (
        lines.select(passed.alias("_passed"), "commodity_group", "month_year_text")
        .groupBy("_passed", F.when(numeric, F.col("commodity_group")).alias("commodity_group"),
                 F.when(numeric, F.col("month_year_text")).alias("month_year_text"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    flagged = (
        texts.join(spelling_map, "commodity_group", "left")
        .withColumn("full_date", S.parse_month("month_year_text"))
        .join(held, ["full_date", "group_id"], "left")
    )
    s1, s2 = F.col("_passed") >= 1, numeric
    s3 = s2 & F.col("group_id").isNotNull()
    s4 = s3 & F.col("full_date").isNotNull()
    s5 = s4 & F.col("_held").isNull()
    counts = flagged.agg(*[
        F.coalesce(F.sum(F.when(passed, F.col("_n"))), F.lit(0)).cast("long").alias(name)
        for name, passed in zip(STAGES, [F.lit(True), s1, s2, s3, s4, s5], strict=True)
    ])
    stack = ", ".join(f"{i + 1}, '{name}', `{name}`" for i, name in enumerate(STAGES))
    return counts.select(F.expr(f"stack({len(STAGES)}, {stack}) as (stage_order, stage, n_rows)"))


def rejected_lines(lines: DataFrame, groups: DataFrame, label: str = S.CHOSEN_LABEL) -> DataFrame:
    """Lines of the chosen series the load rules drop, with the first rule each fails."""
    spelling_map = group_spellings(lines, groups).select("commodity_group", "group_id")
    chosen = lookup_join(series_filter(lines, label), spelling_map, ["commodity_group"], salt_by=LINE_KEY, how="left")
    reason = (
        F.when(~S.is_numeric_text("value_text"), F.lit("not_numeric"))
        .when(F.col("group_id").isNull(), F.lit("unknown_group"))
        .when(S.parse_month("month_year_text").isNull(), F.lit("bad_month"))
    )
    return (
        chosen.withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .select("file_name", "line_no", "landed_at", "reason", "commodity_group", "month_year_text", "value_text")
    )
