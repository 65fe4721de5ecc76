"""The continuous refresh over a landing folder: files arriving over two runs, restarts, replays."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from fractions import Fraction

import pyarrow.parquet as pq
import pytest

import bruteforce as B
from landed import data_dir

from pricedex.operators import changes as CH
from pricedex.plans import maintenance as M
from pricedex.sources import tables as T
from pricedex.sources.store import Warehouse
from pricedex.streaming import refresh as ST

NOW = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)


def _land(table, folder, name):
    pq.write_table(table, os.path.join(folder, name))


def test_restart_neither_skips_nor_reloads(spark):
    root = data_dir("sf0.001")
    lines = pq.read_table(f"{root}/cpi_export_lines.parquet")
    frame = lines.to_pandas()
    deliveries = sorted({(d.landed_at, d.file_name) for d in frame.itertuples()})
    cut = deliveries[len(deliveries) // 2]
    first = frame.apply(lambda r: (r.landed_at, r.file_name) < cut, axis=1).to_numpy()

    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, checkpoint = os.path.join(work, "landing"), os.path.join(work, "stream")
    os.makedirs(landing)
    wh = Warehouse(spark, root, os.path.join(work, "warehouse"))
    log_before = wh.load_log.count()

    _land(lines.filter(first), landing, "part-1.parquet")
    ST.start_refresh(wh, landing, checkpoint, NOW).awaitTermination()
    after_first = wh.load_log.count() - log_before
    assert after_first == sum(1 for d in deliveries if d < cut)

    _land(lines.filter(~first), landing, "part-2.parquet")
    ST.start_refresh(wh, landing, checkpoint, NOW).awaitTermination()
    assert wh.load_log.count() - log_before == len(deliveries)

    # A restart with nothing new loads nothing.
    ST.start_refresh(wh, landing, checkpoint, NOW).awaitTermination()
    assert wh.load_log.count() - log_before == len(deliveries)

    # A replayed micro-batch (the whole landing folder again) is recognised and inserts nothing.
    facts_before = wh.facts.count()
    assert ST.refresh_batch(wh, spark.read.parquet(landing), NOW) is None
    assert wh.facts.count() == facts_before

    # The loaded keys and values are those of one delivery-at-a-time replay.
    groups, months = B.read(root, "cpi_groups"), B.read(root, "cpi_months")
    facts = B.read(root, "cpi_facts")
    dates = dict(zip(months.date_id, months.full_date))
    held = {(dates[d], int(g)) for d, g in zip(facts.date_id, facts.group_id)
            if B.none(d) is not None and B.none(g) is not None and d in dates}
    _, inserted = B.replay(frame, groups, held, 1)
    got = ST.current_facts(wh).collect()
    stored = {(r.full_date, r.group_id): (None if r.index_value is None else Fraction(str(r.index_value)))
              for r in got}
    for key, value in inserted.items():
        assert stored[key] == value
    assert len(got) == facts_before

    # Changes equal a full recalculation of the final facts, although later refreshes only
    # recalculated the groups that received rows.
    full = CH.recalculate_changes(wh.facts).select("record_id", "mom_change", "yoy_change")
    assert full.exceptAll(wh.facts.select("record_id", "mom_change", "yoy_change")).count() == 0

    # The summary equals the facts after every refresh.
    summary = wh.summary.select("date_id", "group_id", "index_value", "mom_change", "yoy_change")
    keyed = wh.facts.filter("date_id IS NOT NULL AND group_id IS NOT NULL").select(
        "date_id", "group_id", "index_value", "mom_change", "yoy_change")
    assert keyed.exceptAll(summary).count() == 0


def test_table_as_one_file_or_many_parts(spark):
    """Deliveries cut over part files load as a whole; a part that lands after its delivery stops the refresh."""
    root = data_dir("sf0.001")
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    lines = pq.read_table(f"{root}/cpi_export_lines.parquet")
    parts = os.path.join(work, "parts")
    os.makedirs(parts)
    for k in range(20):
        _land(lines.filter([i % 20 == k for i in range(len(lines))]), parts, f"part-{k}.parquet")
    found = []
    for name, source in (("file", f"{root}/cpi_export_lines.parquet"), ("folder", parts)):
        wh = Warehouse(spark, root, os.path.join(work, name))
        ST.start_refresh(wh, source, os.path.join(work, f"{name}-stream"), NOW).awaitTermination()
        found.append(sorted(map(str, ST.current_facts(wh).collect())))
    assert found[0] == found[1]

    # A rerun of the batch loader over the same deliveries inserts nothing, whatever failed before.
    before = wh.facts.count()
    assert M.load_exports(wh, wh.export_lines, NOW).isEmpty()
    assert wh.facts.count() == before

    late = Warehouse(spark, root, os.path.join(work, "late"))
    some = spark.read.parquet(os.path.join(parts, "part-0.parquet"))
    ST.refresh_batch(late, some, NOW)
    with pytest.raises(M.LateLines):
        ST.refresh_batch(late, spark.read.parquet(os.path.join(parts, "part-1.parquet")), NOW)


def test_late_lines_from_the_middle_of_a_delivery(spark):
    """A rerun over the whole table tells lines that the first load lacked, even between its first and last line."""
    wh = Warehouse(spark, data_dir("sf0.001"), os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "wh"))
    lines = _made_up_lines(spark, [["2024 January", "2024 February", "2024 March", "2024 April"]])
    M.load_exports(wh, lines.filter("line_no <> 3"), NOW)
    assert M.unloaded_lines(wh, lines.filter("line_no <> 3")).isEmpty()
    with pytest.raises(M.LateLines):
        M.load_exports(wh, lines, NOW)


def test_small_delivery_leaves_other_parts_in_place(spark):
    """Only the folders that hold a delivery's group are replaced, in facts and summary."""
    wh = Warehouse(spark, data_dir("sf0.001"), os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "wh"))
    lines = _made_up_lines(spark, [["1903 January"], ["1903 February"]])
    first, second = lines.filter("file_name = 'made-up-1.csv'"), lines.filter("file_name = 'made-up-2.csv'")
    ST.refresh_batch(wh, first, NOW)
    before = {name: set(wh.folders(name)) for name in ("cpi_facts", "cpi_summary")}
    rows = wh.facts.count()
    ST.refresh_batch(wh, second, NOW)
    for name, folders in before.items():
        assert len(folders) > 2
        assert len(folders - set(wh.folders(name))) == 1 and len(wh.folders(name)) == len(folders)
    assert wh.facts.count() == rows + 1
    facts = wh.facts.filter("date_id IS NOT NULL AND group_id IS NOT NULL").select("date_id", "group_id", "index_value", "mom_change", "yoy_change")
    assert facts.exceptAll(wh.summary.select(*facts.columns)).isEmpty()
    full = CH.recalculate_changes(wh.facts)
    assert full.exceptAll(wh.facts.select(*full.columns)).isEmpty()


def _made_up_lines(spark, deliveries):
    """Export lines made up for a test: per delivery, the months of its lines, all of one group."""
    rows = []
    for day, months in enumerate(deliveries, 1):
        for n, month in enumerate(months, 2):
            rows.append({"file_name": f"made-up-{day}.csv", "line_no": n, "landed_at": dt.datetime(2026, 1, day),
                         "statistic_label": B.LABEL, "month_year_text": month, "commodity_group": "All Items",
                         "unit": "Number", "value_text": f"{100 + day}.5", "source_system": "test",
                         "exported_at": dt.datetime(2026, 1, day)})
    names = [f.name for f in T.EXPORT_LINES.fields]
    return spark.createDataFrame([tuple(r.get(c) for c in names) for r in rows], T.EXPORT_LINES)


def _inserted(wh):
    return sorted(r.full_date.isoformat()[:7] for r in ST.current_facts(wh).filter("full_date < '1950-01-01'").collect())


def test_strict_refresh_stops_at_the_failure_until_it_is_closed(spark):
    wh = Warehouse(spark, data_dir("sf0.001"), tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/warehouse")
    lines = _made_up_lines(spark, [["1901 January"], ["1901 February", "1901 February"], ["1901 March"]])
    for _ in range(2):  # a restart raises again
        with pytest.raises(ST.FailedDeliveries, match="made-up-2.csv"):
            ST.refresh_batch(wh, lines, NOW, strict=True)
        assert _inserted(wh) == ["1901-01"]
    ST.refresh_batch(wh, lines, NOW)
    assert _inserted(wh) == ["1901-01", "1901-03"]
    assert ST.refresh_batch(wh, lines, NOW, strict=True) is None


def test_repeated_key_in_many_deliveries(spark):
    """Deliveries that all repeat one month fail until one brings it once; from then on it does no harm."""
    twice = ["1902 May", "1902 May"]
    lines = _made_up_lines(spark, [twice] * 9 + [["1902 May"]] + [[*twice, f"{1910 + k} June"] for k in range(9)])
    wh = Warehouse(spark, data_dir("sf0.001"), tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/warehouse")
    runs = sorted((r.file_name, r.status, r.rows_inserted) for r in M.load_exports(wh, lines, NOW).collect())
    want, _ = B.replay(lines.toPandas(), B.read(data_dir("sf0.001"), "cpi_groups"), set(), 1)
    assert runs == sorted((name, status, n) for name, _, _, status, n in want)
    assert [status for _, status, _ in runs].count("FAILED") == 9
