"""Reports against rows worked out in plain Python from the landed tables."""

from __future__ import annotations

import datetime as dt
import unicodedata
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from landed import data_dir

from pricedex import catalog


def joined(root):
    """Every (fact, month, group) whose ids meet."""
    read = lambda name: pq.read_table(f"{root}/{name}.parquet").to_pylist()
    months, groups = defaultdict(list), defaultdict(list)
    for m in read("cpi_months"):
        months[m["date_id"]].append(m)
    for g in read("cpi_groups"):
        groups[g["group_id"]].append(g)
    return [(f, m, g) for f in read("cpi_facts") if f["date_id"] is not None and f["group_id"] is not None
            for m in months[f["date_id"]] for g in groups[f["group_id"]]]


def level(change):
    if change is None:
        return "No Data"
    return "Deflation" if change < 0 else "Low" if change <= 2 else "Moderate" if change <= 5 else "High"


def folded(text):
    return "".join(c for c in unicodedata.normalize("NFD", text or "") if not unicodedata.combining(c)).lower()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_reports(spark, folder):
    root = data_dir(folder)
    rows = joined(root)
    got = lambda name: [tuple(r) for r in getattr(catalog, name)(spark, root).collect()]

    assert Counter(got("monthly_summary")) == Counter(
        (m["full_date"], m["year"], m["quarter"], m["month_name"], g["group_name"], g["group_category"],
         f["index_value"], f["mom_change"], f["yoy_change"], level(f["yoy_change"])) for f, m, g in rows)

    high = [(m, g["group_name"], f["yoy_change"]) for f, m, g in rows if (f["yoy_change"] or 0) > 5]
    alerts = got("inflation_alerts")
    assert Counter(alerts) == Counter((m["full_date"], name, y) for m, name, y in high)
    assert [a[2] for a in alerts] == sorted((a[2] for a in alerts), reverse=True)
    year = got("alerts_for_year")
    assert Counter(year) == Counter((name, m["full_date"], y) for m, name, y in high if m["year"] == 2022)
    assert [a[2] for a in year] == sorted((a[2] for a in year), reverse=True)

    ranked = sorted(high, key=lambda h: (-h[2], h[1] is not None, h[1] or "", h[0]["full_date"]))
    assert got("inflation_alerts_top") == [(i, m["full_date"], name, y) for i, (m, name, y) in enumerate(ranked[:10], 1)]
    assert Counter(got("star_join")) == Counter(
        (f["record_id"], *[m[c] for c in ("full_date", "year", "quarter", "month_num", "month_name")],
         *[g[c] for c in ("group_id", "group_name", "group_category")], *[f[c] for c in ("index_value", "mom_change", "yoy_change")]) for f, m, g in rows)

    trend = got("trend")
    first, last = dt.date(2020, 1, 1), dt.date(2024, 12, 31)
    assert Counter(trend) == Counter(
        (m["full_date"], g["group_name"], f["index_value"], f["mom_change"], f["yoy_change"]) for f, m, g in rows
        if folded(g["group_name"]) == "food and soft drinks" and m["full_date"] and first <= m["full_date"] <= last)
    assert [t[0] for t in trend] == sorted(t[0] for t in trend)

    null_first = lambda v, least: (v is not None, v if v is not None else least)
    order = sorted(rows, key=lambda r: (null_first(r[2]["group_name"], ""), null_first(r[1]["full_date"], dt.date.min), null_first(r[0]["record_id"], 0)))
    assert got("fact_listing") == [(i, f["record_id"], m["full_date"], g["group_name"], f["index_value"], f["mom_change"], f["yoy_change"])
                                   for i, (f, m, g) in enumerate(order[:30], 1)]


def test_running_total_needs_no_single_task(spark):
    plan = catalog.load_history(spark, data_dir("sf0.001"))._jdf.queryExecution().toString()
    assert "SinglePartition" not in plan
