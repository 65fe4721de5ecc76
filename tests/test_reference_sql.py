"""Every job that has a SQL statement of its result beside its code returns exactly those rows.

The SQL runs in DuckDB over the same landed tables, on the small folder and on the folder of odd
rows (NULLs, repeated rows and repeated keys).
"""

from __future__ import annotations

import glob
import os

import pytest

from landed import data_dir
from sqlcheck import diff, duck

from pricedex import catalog

PACKAGE = os.path.join(os.path.dirname(os.path.dirname(os.path.abspath(__file__))), "pricedex")
STATEMENTS = sorted(glob.glob(os.path.join(PACKAGE, "**", "sql", "*.sql"), recursive=True))
ORDERED = {"trend", "alerts_for_year", "headline_trend", "alerts_from_exports"}


def _name(path: str) -> str:
    return os.path.basename(path)[: -len(".sql")]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("path", STATEMENTS, ids=_name)
def test_matches_sql(spark, path, folder):
    name = _name(path)
    root = data_dir(folder)
    df = getattr(catalog, name)(spark, root)
    with open(path) as fh:
        sql = fh.read()
    report = diff(df, duck(root), sql, ordered=name in ORDERED)
    assert report == "", f"{name} on {folder}: {report}"
