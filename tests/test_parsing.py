"""Texts that the exports rarely hold: long fields, bare line feeds, empty first fields, trailing newlines."""

from __future__ import annotations

import datetime as dt

from pricedex.functions import scalars as S
from pricedex.sources import csv_exports as CSV


def test_csv_fields_are_kept_exactly(spark):
    # The lines are made up for the test.
    long = 'a,""b' * 40_000
    text = f'h\r\n"{long}","2024 March","x\ny","",\\N\r\n,"b",c,"d","e"\r\n"one","two","three","four"'
    files = spark.createDataFrame([("f", dt.datetime(2024, 1, 1), text)], "file_name string, landed_at timestamp, csv_text string")
    rows = [tuple(r)[1:] for r in CSV.csv_ingest(files).orderBy("line_no").collect()]
    assert rows == [(2, long.replace('""', '"'), "2024 March", "x\ny", "", None), (3, "", "b", "c", "d", "e"), (4, "one", "two", "three", "four", None)]


def test_a_trailing_newline_is_no_number(spark):
    texts = spark.createDataFrame([("101.2",), ("101.2\n",), ("7",), ("7\r",), (None,)], "value_text string")
    assert [r.value_text for r in texts.where(S.is_numeric_text()).collect()] == ["101.2", "7"]
