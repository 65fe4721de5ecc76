"""Published versions and the origin of facts against plain Python, and the report against SQL over the state it was built from."""

from __future__ import annotations

import re
from collections import defaultdict

import bruteforce as B
import pytest
from landed import data_dir
from sqlcheck import diff, duck
from test_cycle import FOLDERS, Died, assert_summary_follows, frac, rows, stored, warehouse, whole, with_changes

from pricedex import catalog
from pricedex.plans import publishing as P
from pricedex.sources.store import Warehouse


def valid_lines(root):
    """(month, group_id, value, line) of every line that the load rules keep."""
    lines, groups = B.read(root, "cpi_export_lines"), B.read(root, "cpi_groups")
    by_name = {B.fold(n): int(g) for g, n in zip(groups.group_id, groups.group_name) if B.none(n) is not None}
    for r in lines.to_dict("records"):
        label, text, group, month = (B.none(r[c]) for c in ("statistic_label", "value_text", "commodity_group", "month_year_text"))
        if label is None or B.fold(label) != B.fold(B.LABEL) or not B.is_numeric(text) or group is None or B.fold(group) not in by_name:
            continue
        value, overflow = B.index_of(text)
        if B.month_of(month) and not overflow:
            yield B.month_of(month), by_name[B.fold(group)], value, r


@pytest.mark.parametrize("folder", FOLDERS)
def test_published_versions(spark, folder):
    root, last = data_dir(folder), defaultdict(dict)
    for month, group, value, r in valid_lines(root):
        at, place = r["exported_at"], (r["landed_at"], r["file_name"], r["line_no"])
        last[month, group][at] = max(last[month, group].get(at, (place, value)), (place, value))
    want = []
    for (month, group), exports in last.items():
        starts = []
        for at, (_, value) in sorted(exports.items()):
            if not starts or starts[-1][1] != value:
                starts.append((at.to_pydatetime().replace(tzinfo=None), value))
        ends = [at for at, _ in starts[1:]] + [None]
        want += [(month, group, n, value, at, end) for n, ((at, value), end) in enumerate(zip(starts, ends), 1)]
    assert rows(catalog.published_versions(spark, root)) == sorted(want, key=repr)
    assert any(w[2] > 1 for w in want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_fact_provenance(spark, folder):
    root = data_dir(folder)
    months = B.read(root, "cpi_months")
    ids = {m: int(d) for d, m in zip(months.date_id, months.full_date)}
    lines = defaultdict(lambda: defaultdict(list))
    for month, group, value, r in valid_lines(root):
        if month in ids:
            lines[ids[month], group][value].append((r["landed_at"], r["file_name"], r["line_no"]))
    want = []
    for f in stored(root):
        found = lines.get((f["date_id"], f["group_id"]), {})
        first = min(found.get(f["index_value"], [(None, None, None)]))
        status = "traced" if first[1] else "differs" if found else "unpublished"
        want.append((f["record_id"], f["batch_id"], status, first[1], whole(first[2]), first[0] and first[0].to_pydatetime().replace(tzinfo=None)))
    assert rows(catalog.fact_provenance(spark, root)) == sorted(want, key=repr)
    assert {w[2] for w in want} == {"traced", "differs", "unpublished"}


@pytest.mark.parametrize("folder", FOLDERS)
def test_report(spark, folder, monkeypatch):
    root = data_dir(folder)
    wh = warehouse(spark, root)
    publish = lambda: P.publish_report(wh, catalog.NOW, *catalog.PERIOD)
    listing = publish()
    assert listing.columns == ["page", "dataset", "n_rows"]
    assert_summary_follows(wh)
    report = P.read_report(wh)
    assert {(r.dataset, r.n_rows) for r in listing.collect()} == {(name, df.count()) for name, df in report.items()} and len(report) == 11

    # Each dataset is what its SQL says about the tables as they are now.
    con = duck(root)
    for name in ("cpi_facts", "cpi_summary"):
        con.execute(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM read_parquet('{wh.folders(name)[0]}/*.parquet')")
    latest = report["headline_kpis"].first().latest_date
    statements = catalog.reference_sql()
    for name in set(report) & set(statements):
        assert diff(report[name], con, re.sub(r"DATE '2024-06-01'", f"DATE '{latest}'", statements[name]) if name == "commodity_comparison" else statements[name]) == "", name
    assert set(report) - set(statements) == {"inflation_alerts"}
    changes, known = with_changes(stored(root)), set(B.read(root, "cpi_groups").group_id)
    dates = set(B.read(root, "cpi_months").date_id)
    alerts = [changes[f["record_id"]][1] for f in stored(root) if f["date_id"] in dates and f["group_id"] in known and (changes[f["record_id"]][1] or 0) > 5]
    assert sorted(frac(r.yoy_change) for r in report["inflation_alerts"].collect()) == sorted(alerts)

    # A run that dies in the middle leaves the facts and the whole report as they were.
    names = ["cpi_facts", "cpi_summary", *map(P.report_table, report)]
    before, write, writes = [wh.folders(n) for n in names], Warehouse._write, []

    def dying(self, name, *args):
        writes.append(name)
        if len(writes) == 8:
            raise Died
        return write(self, name, *args)

    with monkeypatch.context() as patch:
        patch.setattr(Warehouse, "_write", dying)
        with pytest.raises(Died):
            publish()
    assert [wh.folders(n) for n in names] == before
    assert rows(publish()) == rows(listing)
