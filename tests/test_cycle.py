"""Revisions, alerts, withdrawals and the monthly cycle: against plain Python, when run twice, and when they die midway."""

from __future__ import annotations

import os
import re
import tempfile
from fractions import Fraction

import bruteforce as B
import pytest
from landed import data_dir

from pricedex import catalog
from pricedex.operators import summary as SM
from pricedex.plans import maintenance as M
from pricedex.sources.store import Warehouse

FOLDERS = ["sf0.001", "odd"]
CHANGES = ["mom_change", "yoy_change"]


def frac(v):
    return None if B.none(v) is None else Fraction(str(v))


def whole(v):
    return None if B.none(v) is None else int(v)


def stored(root):
    """The landed facts as dictionaries."""
    return [{c: (frac if c in ("index_value", *CHANGES) else whole)(v) for c, v in r.items() if c != "load_timestamp"} for r in B.read(root, "cpi_facts").to_dict("records")]


def with_changes(facts):
    """record_id -> recalculated (mom, yoy)."""
    keyed = [f for f in facts if f["date_id"] is not None and f["group_id"] is not None]
    changes = B.recalculated([(f["group_id"], (f["date_id"], f["record_id"]), f["record_id"], f["index_value"]) for f in keyed])
    return {f["record_id"]: changes.get(f["record_id"], (None, None)) for f in facts}


def warehouse(spark, root):
    return Warehouse(spark, root, os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "wh"))


def rows(df):
    return sorted((tuple(frac(v) if hasattr(v, "as_tuple") else v for v in r) for r in df.collect()), key=repr)


def state(wh):
    return {name: rows(wh.table(name)) for name in ("cpi_facts", "cpi_summary", "cpi_months", "cpi_deliveries")}


def assert_summary_follows(wh):
    keyed = wh.facts.filter("date_id is not null and group_id is not null").select(*SM.KEY, *SM.MEASURES)
    assert keyed.exceptAll(wh.summary.select(*SM.KEY, *SM.MEASURES)).isEmpty()


@pytest.mark.parametrize("folder", FOLDERS)
def test_revisions(spark, folder):
    root = data_dir(folder)
    months = dict(zip(B.read(root, "cpi_months").full_date, B.read(root, "cpi_months").date_id))
    latest = B.published(B.read(root, "cpi_export_lines"), B.read(root, "cpi_groups"), B.index_line(B.LABEL))
    latest = {(int(months[m]), g): v for (m, g), v in latest.items() if m in months}
    facts, old = stored(root), {}
    for f in facts:
        new = latest.get((f["date_id"], f["group_id"]))
        if new is not None and new != f["index_value"]:
            old[f["record_id"]], f["index_value"] = f["index_value"], new
    changes = with_changes(facts)
    want = [(f["record_id"], f["date_id"], f["group_id"], old[f["record_id"]], f["index_value"], *changes[f["record_id"]]) for f in facts if f["record_id"] in old]
    wh = warehouse(spark, root)
    assert rows(M.apply_revisions(wh, wh.export_lines, catalog.NOW)) == sorted(want, key=repr) != []
    assert_summary_follows(wh)
    assert M.apply_revisions(wh, wh.export_lines, catalog.NOW).isEmpty()
    log = wh.load_log.orderBy("log_id").collect()[-2:]
    assert [(r.load_type, r.status, r.rows_updated) for r in log] == [("INCREMENTAL", "SUCCESS", len(want)), ("INCREMENTAL", "SUCCESS", 0)]


@pytest.mark.parametrize("folder", FOLDERS)
def test_new_alerts(spark, folder, monkeypatch):
    root = data_dir(folder)
    facts = stored(root)
    changes = with_changes(facts)
    months = dict(zip(B.read(root, "cpi_months").date_id, B.read(root, "cpi_months").full_date))
    names = dict(zip(B.read(root, "cpi_groups").group_id, map(B.none, B.read(root, "cpi_groups").group_name)))
    want = [(f["record_id"], months[f["date_id"]], f["group_id"], names[f["group_id"]], changes[f["record_id"]][1], f["yoy_change"]) for f in facts
            if (changes[f["record_id"]][1] or 0) > 5 and not (f["yoy_change"] or 0) > 5 and f["date_id"] in months and f["group_id"] in names]
    wh = warehouse(spark, root)
    with monkeypatch.context() as dying:
        dying.setattr(Warehouse, "append", died)
        with pytest.raises(Died):
            M.new_alerts(wh, catalog.NOW)
    assert rows(M.new_alerts(wh, catalog.NOW)) == sorted(want, key=repr)
    assert M.new_alerts(wh, catalog.NOW).isEmpty()
    assert wh.table("cpi_new_alerts").count() == len(want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_withdrawn_load(spark, folder):
    root = data_dir(folder)
    log = B.read(root, "cpi_load_log")
    good = sorted(int(i) for i, s in zip(log.log_id, log.status) if s == "SUCCESS")
    facts = stored(root)
    left = [f for f in facts if f["batch_id"] in good[:-1]]
    changes = with_changes(left)
    wh = warehouse(spark, root)
    columns = ["record_id", "batch_id", "date_id", "group_id", "index_value", *CHANGES]
    want = sorted(((*(f[c] for c in columns[:5]), *changes[f["record_id"]]) for f in left), key=repr)
    assert rows(M.withdraw_load(wh, good[-1], catalog.NOW).select(columns)) == want
    assert_summary_follows(wh)
    key = lambda f: (f["date_id"], f["group_id"])
    gone = {key(f) for f in facts} - {key(f) for f in left}
    assert not gone & {(r.date_id, r.group_id) for r in wh.summary.collect()}
    closed = {r.log_id: (r.status, r.completed_at is not None) for r in wh.load_log.collect()}
    assert closed[good[-1]] == ("FAILED", True) and {s for s, _ in closed.values()} == {"SUCCESS", "FAILED"}
    before = wh.folders("cpi_facts")
    assert rows(M.withdraw_load(wh, good[-1], catalog.NOW).select(columns)) == want and wh.folders("cpi_facts") == before


class Died(Exception):
    """Stands for whatever stops a job."""


def died(*args, **kwargs):
    raise Died


def test_load_that_dies_changes_nothing(spark, monkeypatch):
    """After any of its writes: the old state stays readable, the log tells of the dead load, and the next one takes new ids."""
    wh = warehouse(spark, data_dir("sf0.001"))
    before, write, first = state(wh), Warehouse._write, wh.load_log.count()
    lines = wh.export_lines
    for last in range(2, 7):
        writes = []

        def dying(self, name, *args):
            writes.append(name)
            if len(writes) == last:
                raise Died
            return write(self, name, *args)

        with monkeypatch.context() as patch:
            patch.setattr(Warehouse, "_write", dying)
            with pytest.raises(Died):
                M.load_exports(wh, lines, catalog.NOW)
        assert state(wh) == before
    open_rows = wh.load_log.filter("status = 'PARTIAL' and started_at = timestamp'2027-01-01'")
    deliveries = lines.select("file_name", "landed_at").distinct().count()
    assert open_rows.count() == 5 * deliveries and open_rows.filter("completed_at is not null").isEmpty()
    runs = M.load_exports(wh, lines, catalog.NOW)
    assert runs.count() == deliveries and runs.select("batch_id").intersect(open_rows.select("log_id")).isEmpty()
    assert wh.load_log.select("log_id").distinct().count() == wh.load_log.count() == first + 6 * deliveries
    assert wh.load_log.filter("started_at = timestamp'2027-01-01' and status <> 'PARTIAL' and completed_at <= started_at").isEmpty()


@pytest.mark.parametrize("folder", FOLDERS)
def test_cycle(spark, folder, monkeypatch):
    root = data_dir(folder)
    files, groups, months = (B.read(root, f"cpi_{n}") for n in ("csv_files", "groups", "months"))
    lines = [dict(zip(("statistic_label", "month_year_text", "commodity_group", "unit", "value_text"), (*fields, *[None] * 5)), file_name=f.file_name, landed_at=f.landed_at, line_no=i)
             for f in files.itertuples() for i, fields in enumerate(B.parse_csv(f.csv_text), 1) if i > 1]
    facts = stored(root)
    dates = {int(d): m for d, m in zip(months.date_id, months.full_date)}
    held = {(dates[f["date_id"]], f["group_id"]) for f in facts if f["date_id"] in dates and f["group_id"] is not None}
    runs, inserted = B.replay(B.pd.DataFrame(lines), groups, held, 1)
    named = {B.month_of(line["month_year_text"]) for line in lines} - {None, *dates.values()}
    dates |= {max(dates) + 1 + i: m for i, m in enumerate(sorted(named))}
    ids = {m: d for d, m in dates.items()}
    top = max(f["record_id"] for f in facts)
    facts += [{"record_id": top + 1 + i, "date_id": ids[m], "group_id": g, "index_value": v} for i, ((m, g), v) in enumerate(inserted.items())]
    changes, known = with_changes(facts), {int(g): (B.none(n), B.none(c)) for g, n, c in zip(groups.group_id, groups.group_name, groups.group_category)}
    want = [(dates[f["date_id"]], *known[f["group_id"]], f["index_value"], *changes[f["record_id"]]) for f in facts if f["date_id"] in dates and f["group_id"] in known]

    wh = warehouse(spark, root)
    with monkeypatch.context() as patch:  # dies after the load
        patch.setattr(M, "clustered", died)
        with pytest.raises(Died):
            M.refresh_from_csv(wh, catalog.NOW)
    loaded = wh.load_log.count()
    report = M.refresh_from_csv(wh, catalog.NOW)
    assert rows(report.select("full_date", "group_name", "group_category", "index_value", *CHANGES)) == sorted(want, key=repr)
    assert report.columns == catalog.monthly_summary(spark, root).columns
    assert wh.load_log.count() == loaded == len(B.read(root, "cpi_load_log")) + len(runs)
    assert_summary_follows(wh)


@pytest.mark.parametrize("folder", FOLDERS)
def test_recovery_from_other_bases(spark, folder):
    root = data_dir(folder)
    label = re.compile(re.escape(B.fold(B.LABEL)).replace("2023", "([0-9]{4})"))

    def read_line(text, value):
        year = label.fullmatch(text)
        return ((int(year[1]),), B.index_of(value)[0]) if year and B.is_numeric(value) and not B.index_of(value)[1] else None

    values = B.published(B.read(root, "cpi_export_lines"), B.read(root, "cpi_groups"), read_line)
    months = dict(zip(B.read(root, "cpi_months").date_id, B.read(root, "cpi_months").full_date))
    held = {(months.get(f["date_id"]), f["group_id"]) for f in stored(root)} | {(m, g) for m, g, y in values if y == 2023}
    want = {}
    for (month, group, year), value in sorted(values.items()):
        base = values.get((B.dt.date(2023, 12, 1), group, year))
        if (month, group) not in held and base:
            want[month, group] = (month, group, year, value, B.round2(value / base * 100))
    got = rows(catalog.recover_from_other_bases(spark, root))
    assert got == sorted(want.values(), key=repr)


@pytest.mark.parametrize("folder", FOLDERS)
def test_published_changes(spark, folder):
    root = data_dir(folder)

    def read_line(text, value):
        horizon = {B.fold(f"Consumer Price Index, change over {n} month{s} (%)"): n for n, s in ((1, ""), (12, "s"))}.get(text)
        if horizon is None or not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", value) or abs(B.round2(Fraction(value))) > Fraction(999999, 100):
            return None
        return (horizon,), B.round2(Fraction(value))

    stated = B.published(B.read(root, "cpi_export_lines"), B.read(root, "cpi_groups"), read_line)
    calculated = {r.record_id: r for r in catalog.calendar_changes(spark, root).collect()}
    want = []
    for key, r in calculated.items():
        for horizon, own in ((1, frac(r.mom_change)), (12, frac(r.yoy_change))):
            theirs = stated.get((r.full_date, r.group_id, horizon))
            if theirs is not None:
                want.append((key, r.full_date, r.group_id, horizon, own, theirs, None if own is None else own - theirs))
    assert rows(catalog.published_change_check(spark, root)) == sorted(want, key=repr) != []
