"""The all-or-nothing batch loader of export deliveries, expressed as set operations.

A delivery is the lines sharing (file_name, landed_at); exact copies of a line count once.
Deliveries run in landed_at order, then file_name. Each one inserts the (month, group) keys of its
loadable lines that are not held yet, unless one of those new keys is *bad* in it: held by two or
more of its lines, or by a line whose value is too large to store. Then the whole delivery fails.

Replaying deliveries one by one would be a driver loop over thousands of small jobs. Instead the
outcome is solved as a fixed point over all deliveries at once:

* a delivery with no bad key outside the starting facts always succeeds;
* a bad key of delivery D is harmless exactly when some earlier *successful* delivery inserted it,
  and only a delivery in which the key is not bad can be the first to do so;
* each round settles every undecided delivery whose bad keys are all decided: harmless, or
  harmful because every earlier delivery that could have inserted the key is known to have failed.

The earliest undecided delivery always settles, so the rounds end; on real data one or two
rounds suffice, because bad keys are rare. Each round needs two numbers per bad key, the first
delivery that inserts it and the first undecided one that might, so no bad pair is ever matched with
all earlier deliveries of its key. The result of a round is checkpointed. The key a
successful delivery inserts is then the first successful delivery holding it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricedex.functions import scalars as S
from pricedex.operators import exports as X
from pricedex.operators.joins import lookup_join
from pricedex.operators.numbering import number_rows

KEY = ["full_date", "group_id"]
SUCCESS, FAILED = "SUCCESS", "FAILED"
LOAD_ERROR = "SQL exception during load"


def held_keys(facts: DataFrame, months: DataFrame) -> DataFrame:
    """(full_date, group_id) of the facts, by the month dimension; keys of several facts repeat."""
    return (
        facts.filter(F.col("group_id").isNotNull())
        .join(F.broadcast(months.select("date_id", "full_date")), "date_id")
        .select(*KEY)
    )


#: Landed lines per task of a step that sorts the loadable ones among them, so that more lines mean more tasks, not larger ones.
LINES_PER_TASK = 1 << 20


def new_key_lines(loadable: DataFrame, held: DataFrame, delivery: list[str], n_lines: int) -> DataFrame:
    """Loadable lines whose key is not ``held``, in line order within each key of a delivery (told apart by ``delivery``).

    ``nth_line`` counts the different lines of the key up to this one, and ``next_line`` is the number of the row after it,
    NULL for the last. Exact copies of a line are equal in every column and lie side by side, so a row is the last copy of its
    line if ``next_line`` is another number. That takes one sort and no table of all lines seen. ``n_lines`` is the size of
    the landed table, by which the lines are dealt over tasks.
    """
    tasks = max(int(loadable.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-n_lines // LINES_PER_TASK))
    rows = loadable.select(*delivery, "line_no", *KEY, "index_value", "overflow").repartition(tasks, *KEY)
    # An anti join would move below the repartitioning, and its own shuffle may be merged into few large tasks.
    fresh = rows.join(held.withColumn("_held", F.lit(True)), KEY, "left").filter(F.col("_held").isNull()).drop("_held")
    in_order = Window.partitionBy(*KEY, *delivery).orderBy("line_no")
    return fresh.withColumns({
        "nth_line": F.dense_rank().over(in_order).cast("long"), "next_line": F.lead("line_no").over(in_order)})


def delivery_keys(lines: DataFrame, groups: DataFrame, held: DataFrame, order: DataFrame) -> DataFrame:
    """Per delivery of ``order`` and new key: seq, the key, its number of loadable lines, and overflow and value of the last one.

    ``held`` keys are dropped here, so every row is a key the delivery would have to insert.
    """
    numbered = lookup_join(X.loadable_lines(lines, groups), order, X.DELIVERY, salt_by=["line_no"])
    fresh = new_key_lines(numbered, held, ["seq"], lines.count())
    return fresh.filter(F.col("next_line").isNull()).select("seq", *KEY, F.col("nth_line").alias("n_lines"), "overflow", "index_value")


EXTENT = ["first_line", "last_line", "line_count"]


def delivery_extents(lines: DataFrame) -> DataFrame:
    """First and last line number of each delivery and how many different ones it has.

    Line numbers are collected as the bits of one number per 64 lines. So tasks send a row per 64 lines at most, and exact
    copies of a line count once.
    """
    bit = F.expr("shiftleft(1L, cast(line_no % 64 as int))")
    chunks = lines.groupBy(*X.DELIVERY, F.floor(F.col("line_no") / 64).alias("chunk")).agg(
        F.min("line_no").alias("low"), F.max("line_no").alias("high"), F.bit_or(bit).alias("bits"))
    return chunks.groupBy(*X.DELIVERY).agg(F.min("low").alias("first_line"), F.max("high").alias("last_line"),
                                           F.sum(F.bit_count("bits")).alias("line_count"))


def delivery_order(deliveries: DataFrame) -> DataFrame:
    """Every delivery with its run position ``seq`` = 1, 2, ... by landed_at, then file_name."""
    return number_rows(deliveries.select(*X.DELIVERY), [F.col("landed_at"), F.col("file_name")], "seq")


def _resolve_statuses(order: DataFrame, pairs: DataFrame) -> DataFrame:
    """(seq, status) for every delivery by the fixed point described in the module docstring."""
    is_bad = (F.col("n_lines") >= 2) | F.col("overflow")
    bad = pairs.filter(is_bad).select("seq", *KEY)
    bad_keys = bad.select(*KEY).distinct()
    holders = pairs.filter(~is_bad).join(bad_keys, KEY, "left_semi").select("seq", *KEY)
    holders = holders.checkpoint(eager=True)
    bad = bad.checkpoint(eager=True)

    undecided_seqs = bad.select("seq").distinct()
    status = order.select("seq").join(undecided_seqs, "seq", "left_anti").withColumn(
        "status", F.lit(SUCCESS)
    )
    status = status.checkpoint(eager=True)
    while True:
        open_pairs = bad.join(status, "seq", "left_anti")
        if open_pairs.isEmpty():
            return status
        per_key = holders.join(status, "seq", "left").groupBy(*KEY).agg(
            F.min(F.when(F.col("status") == SUCCESS, F.col("seq"))).alias("first_ok"),
            F.min(F.when(F.col("status").isNull(), F.col("seq"))).alias("first_open"),
        )
        pair_state = open_pairs.join(per_key, KEY, "left").select(
            "seq",
            F.when(F.col("first_ok") < F.col("seq"), F.lit("ok"))
            .when(F.col("first_open") < F.col("seq"), F.lit("open"))
            .otherwise(F.lit("harm"))
            .alias("state"),
        )
        decided = pair_state.groupBy("seq").agg(
            F.count_if(F.col("state") == "harm").alias("n_harm"),
            F.count_if(F.col("state") == "open").alias("n_open"),
        ).filter((F.col("n_harm") > 0) | (F.col("n_open") == 0)).select(
            "seq", F.when(F.col("n_harm") > 0, F.lit(FAILED)).otherwise(F.lit(SUCCESS)).alias("status")
        )
        status = status.unionByName(decided).checkpoint(eager=True)


def plan_loads(lines: DataFrame, groups: DataFrame, held: DataFrame, order: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Outcome of replaying every delivery in ``order`` (see :func:`delivery_order`) against the ``held`` keys.

    Returns ``(runs, inserts)``: one row per delivery (file_name, landed_at, seq, status,
    rows_inserted) and one row per inserted key (full_date, group_id, index_value, seq).
    """
    pairs = delivery_keys(lines, groups, held, order).checkpoint(eager=True)
    status = _resolve_statuses(order, pairs)
    ok_pairs = lookup_join(pairs, status.filter(F.col("status") == SUCCESS).select("seq"), ["seq"], salt_by=KEY)
    inserts = ok_pairs.groupBy(*KEY).agg(F.min_by("index_value", "seq").alias("index_value"), F.min("seq").alias("seq"))
    inserts = inserts.checkpoint(eager=True)
    counts = inserts.groupBy("seq").agg(F.count(F.lit(1)).alias("rows_inserted"))
    runs = (
        order.join(status, "seq")
        .join(counts, "seq", "left")
        .select(*X.DELIVERY, "seq", "status", F.coalesce("rows_inserted", F.lit(0)).cast("long").alias("rows_inserted"))
    )
    return runs, inserts


def until_failure(runs: DataFrame, inserts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The outcome of :func:`plan_loads` up to and including the first failed delivery. Deliveries settle in
    order, so what comes before it is the same whether or not later ones run."""
    first = runs.filter(F.col("status") == FAILED).agg(F.min("seq").alias("seq")).first()["seq"]
    if first is None:
        return runs, inserts
    return runs.filter(F.col("seq") <= first), inserts.filter(F.col("seq") < first)


def batch_failure_causes(lines: DataFrame, groups: DataFrame, months: DataFrame, facts: DataFrame) -> DataFrame:
    """Per delivery judged alone against the given facts: repeated new keys and oversized values."""
    fresh = new_key_lines(X.loadable_lines(lines, groups), held_keys(facts, months), X.DELIVERY, lines.count())
    last_of_key = F.col("next_line").isNull()
    last_copy = last_of_key | (F.col("next_line") != F.col("line_no"))
    causes = F.array_compact(F.array(
        F.when(last_of_key & (F.col("nth_line") >= 2), F.struct(F.lit("repeated_key").alias("cause"), F.col("nth_line").alias("n_lines"))),
        F.when(last_copy & F.col("overflow"), F.struct(F.lit("oversized_value").alias("cause"), F.lit(1).cast("long").alias("n_lines"))),
    ))
    return fresh.select(*X.DELIVERY, *KEY, F.inline(causes)).select(*X.DELIVERY, "cause", *KEY, "n_lines")


def ignored_revisions(lines: DataFrame, groups: DataFrame, months: DataFrame, facts: DataFrame) -> DataFrame:
    """Facts whose stored value differs from a value the exports carry for the same key.

    Lines are counted per key and value before they meet the facts.
    """
    resolved = X.resolve_keys(lines, groups, months).groupBy("date_id", "group_id", "index_value").agg(
        F.count(F.lit(1)).alias("_n"), F.min("landed_at").alias("landed_at"))
    stored = facts.filter(F.col("index_value").isNotNull()).select(
        "date_id", "group_id", F.col("index_value").alias("stored_index")
    )
    revised = resolved.join(stored, ["date_id", "group_id"]).filter(
        F.col("index_value") != F.col("stored_index")
    )
    return revised.groupBy("date_id", "group_id", "stored_index", F.col("index_value").alias("export_index")).agg(
        F.sum("_n").alias("n_lines"), F.min("landed_at").alias("first_landed_at")
    ).select("date_id", "group_id", "stored_index", "export_index", "n_lines", "first_landed_at")


def first_export_values(lines: DataFrame, groups: DataFrame) -> DataFrame:
    """Per (month, group) of the loadable lines, the value of the earliest line by arrival, file, line."""
    order = X.export_order(lines, ["landed_at", "file_name"])
    return X.placed(X.loadable_lines(lines, groups), order, [*KEY, "index_value"]).groupBy(*KEY).agg(F.min_by("index_value", "_at").alias("index_value"))


def alerts_from_exports(lines: DataFrame, groups: DataFrame, year: int,
                        threshold: float = S.ALERT_THRESHOLD) -> DataFrame:
    """Groups and months of one year whose year-over-year change, from the exports alone, is above
    the threshold. The change compares with the 12th earlier month present for the group; a group's
    window holds one row per calendar month, so it stays small however large the exports grow."""
    series = first_export_values(lines, groups)
    w = Window.partitionBy("group_id").orderBy("full_date")
    with_prev = series.withColumn("_prev12", F.lag("index_value", 12).over(w))
    with_yoy = with_prev.withColumn("yoy_change", S.pct_change("index_value", "_prev12"))
    alerts = with_yoy.filter((F.year("full_date") == year) & (F.col("yoy_change") > F.lit(threshold)))
    return (
        alerts.join(groups.select("group_id", "group_name"), "group_id")
        .select("group_name", "full_date", "yoy_change")
        .orderBy(F.col("yoy_change").desc(), "group_name", "full_date")
    )


def fact_rows(inserts: DataFrame, months: DataFrame, first_log_id: int, top_record_id: int, now: dt.datetime) -> DataFrame:
    """New fact rows for the inserted keys: record ids from the natural key, above ``top_record_id``. Delivery ``seq`` gets
    log id ``first_log_id + seq - 1``."""
    return inserts.join(F.broadcast(months.select("date_id", "full_date")), "full_date").select(
        X.record_id_for(F.lit(top_record_id), "full_date", "group_id").alias("record_id"),
        (F.lit(first_log_id) + F.col("seq") - 1).alias("batch_id"),
        "date_id",
        "group_id",
        "index_value",
        F.lit(None).cast(S.CHANGE_TYPE_NAME).alias("mom_change"),
        F.lit(None).cast(S.CHANGE_TYPE_NAME).alias("yoy_change"),
        F.lit(now).alias("load_timestamp"),
    )
