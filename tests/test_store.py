"""The warehouse store: folders, commits and transactions."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from landed import data_dir

from pricedex.sources import store
from pricedex.sources.store import Warehouse


def _deliveries(spark, names):
    at = dt.datetime(2024, 1, 1)
    return spark.createDataFrame([(n, at, i, "LOADED", i, 2, 9, 8) for i, n in enumerate(names)],
                                 "file_name string, landed_at timestamp, batch_id long, status string, "
                                 "rows_inserted long, first_line long, last_line long, line_count long")


def _names(df):
    return sorted(r.file_name for r in df.collect())


def _warehouse(spark):
    return Warehouse(spark, data_dir("sf0.001"), os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "wh"))


def test_append_and_publish(spark, monkeypatch):
    monkeypatch.setattr(store, "MAX_FOLDERS", 3)
    wh = _warehouse(spark)
    assert wh.table("cpi_deliveries").count() == 0
    for names in (["a", "b"], ["c"], ["d"], ["e"]):
        wh.append("cpi_deliveries", _deliveries(spark, names))
    assert _names(wh.table("cpi_deliveries")) == ["a", "b", "c", "d", "e"]
    assert len(wh.folders("cpi_deliveries")) == 2  # the first three became one

    # A table may be rewritten from itself, and frames read before stay as they were.
    current = wh.table("cpi_deliveries")
    wh.publish("cpi_deliveries", current.filter(current.file_name != "b"))
    assert _names(wh.table("cpi_deliveries")) == ["a", "c", "d", "e"]
    assert _names(current) == ["a", "b", "c", "d", "e"]

    added = wh.append("cpi_deliveries", _deliveries(spark, ["f"]))
    wh.append("cpi_deliveries", _deliveries(spark, ["g"]), instead_of=added)
    assert _names(wh.table("cpi_deliveries")) == ["a", "c", "d", "e", "g"]


def test_append_to_landed_table_keeps_seed_rows(spark):
    wh = _warehouse(spark)
    seed = wh.table("cpi_load_log")
    before = seed.count()
    wh.append("cpi_load_log", seed.limit(1))
    assert wh.table("cpi_load_log").count() == before + 1


def test_transaction_is_all_or_nothing(spark):
    wh = _warehouse(spark)
    reader = Warehouse(spark, wh.seed, wh.root)
    with pytest.raises(ZeroDivisionError):
        with wh.transaction():
            wh.append("cpi_deliveries", _deliveries(spark, ["a"]))
            assert _names(wh.table("cpi_deliveries")) == ["a"]
            1 / 0
    assert wh.table("cpi_deliveries").isEmpty()
    with wh.transaction():
        wh.append("cpi_deliveries", _deliveries(spark, ["b"]))
        wh.publish("cpi_groups", wh.groups.limit(2))
        assert reader.table("cpi_deliveries").isEmpty() and reader.groups.count() > 2
    assert _names(reader.table("cpi_deliveries")) == ["b"] and reader.groups.count() == 2


def test_second_writer_makes_the_first_fail(spark):
    wh = _warehouse(spark)
    other = Warehouse(spark, wh.seed, wh.root)
    with pytest.raises(store.ConflictingCommit):
        with wh.transaction():
            wh.append("cpi_deliveries", _deliveries(spark, ["a"]))
            other.append("cpi_deliveries", _deliveries(spark, ["b"]))
    assert _names(wh.table("cpi_deliveries")) == ["b"]
