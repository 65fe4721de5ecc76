"""How published values changed from export to export, and which export line stands behind a stored fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricedex.operators import exports as X
from pricedex.operators.joins import lookup_join


def published_versions(lines: DataFrame, groups: DataFrame) -> DataFrame:
    """Every value that the exports gave a (month, group), with the time from which and up to which it was the published one.

    The exports are taken in the order they were published, so files that land late take their place. An export that
    repeats the value before it starts no version; a return to an earlier value does. ``valid_to`` is NULL for the last one.
    The windows see one row per export that holds the key, and only look at neighbouring rows.
    """
    key = ["full_date", "group_id"]
    valid = X.loadable_lines(lines, groups).filter(~F.col("overflow")).withColumn("valid_from", F.col("exported_at"))
    values = X.latest_values(valid, lines, [*key, "valid_from"])
    in_time = Window.partitionBy(*key).orderBy("valid_from")
    changed = values.withColumn("_before", F.lag("index_value").over(in_time)).filter(~F.col("index_value").eqNullSafe(F.col("_before")))
    return changed.select(*key, F.row_number().over(in_time).cast("int").alias("version"), "index_value", "valid_from",
                          F.lead("valid_from").over(in_time).alias("valid_to"))


def fact_provenance(facts: DataFrame, lines: DataFrame, groups: DataFrame, months: DataFrame) -> DataFrame:
    """One row per fact with the line that first delivered its value: record_id, batch_id, status, file_name, line_no, landed_at.

    ``status`` is ``traced``, ``differs`` if the exports only hold other values for the fact's month and group, or ``unpublished``
    if they hold none, as for facts without a month or group. The facts meet one row per month, group and value, however many
    exports repeat it.
    """
    key = ["date_id", "group_id"]
    order = X.export_order(lines, ["landed_at", "file_name"])
    valid = X.attach_date_id(X.loadable_lines(lines, groups).filter(~F.col("overflow")), months)
    first = X.placed(valid, order, [*key, "index_value"]).groupBy(*key, "index_value").agg(F.min("_at").alias("_at")).checkpoint(eager=True)
    known = first.select(*key).distinct().withColumn("_known", F.lit(True))
    traced = facts.select("record_id", "batch_id", *key, "index_value").join(first, [*key, "index_value"], "left").join(known, key, "left")
    status = F.when(F.col("_at").isNotNull(), "traced").when(F.col("_known"), "differs").otherwise("unpublished")
    found = traced.select("record_id", "batch_id", status.alias("status"), F.shiftright("_at", X.LINE_BITS).alias("_order"),
                          F.col("_at").bitwiseAND((1 << X.LINE_BITS) - 1).alias("line_no"))
    return lookup_join(found, order, ["_order"], salt_by=["record_id"], how="left").select(
        "record_id", "batch_id", "status", "file_name", "line_no", "landed_at")
