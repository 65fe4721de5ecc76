"""The batch loader, the rebuild and the stream against a one-delivery-at-a-time Python replay."""

from __future__ import annotations

import datetime as dt
from fractions import Fraction

import pytest

import bruteforce as B
from landed import data_dir

from pricedex import catalog
from pricedex.functions import scalars as S
from pricedex.operators import loading as L


def _frac(v):
    return None if v is None else Fraction(str(v))


def _held(folder):
    facts, months = B.read(folder, "cpi_facts"), B.read(folder, "cpi_months")
    dates = dict(zip(months.date_id, months.full_date))
    return {(dates[d], int(g)) for d, g in zip(facts.date_id, facts.group_id)
            if B.none(d) is not None and B.none(g) is not None and d in dates}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_load_matches_replay(spark, folder):
    root = data_dir(folder)
    log = B.read(root, "cpi_load_log")
    want, _ = B.replay(B.read(root, "cpi_export_lines"), B.read(root, "cpi_groups"), _held(root),
                       int(log.log_id.max()) + 1)
    got = catalog.load_cpi_exports(spark, root).collect()
    assert sorted((r.file_name, r.landed_at, r.batch_id, r.status, r.rows_inserted) for r in got) == sorted(
        (f, la.to_pydatetime().replace(tzinfo=None), b, s, n) for f, la, b, s, n in want)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_rebuild_matches_replay(spark, folder):
    root = data_dir(folder)
    _, inserted = B.replay(B.read(root, "cpi_export_lines"), B.read(root, "cpi_groups"), set(), 1)
    changes = B.recalculated([(g, d, (d, g), v) for (d, g), v in inserted.items()])
    want = sorted((d, g, inserted[(d, g)], *changes[(d, g)]) for d, g in inserted)
    got = sorted((r.full_date, r.group_id, _frac(r.index_value), _frac(r.mom_change), _frac(r.yoy_change))
                 for r in catalog.rebuild_facts_from_exports(spark, root).collect())
    assert got == want


def test_stream_equals_load_then_recalculate(spark):
    root = data_dir("sf0.001")
    facts, months = B.read(root, "cpi_facts"), B.read(root, "cpi_months")
    _, inserted = B.replay(B.read(root, "cpi_export_lines"), B.read(root, "cpi_groups"), _held(root), 1)
    top = int(months.date_id.max())
    known = dict(zip(months.full_date, months.date_id))
    new_months = sorted({d for d, _ in inserted} - set(known))
    ids = {**known, **{d: top + 1 + i for i, d in enumerate(new_months)}}
    dates = {v: k for k, v in ids.items()}
    rows = [(int(d), int(g), _frac(v)) for d, g, v in zip(facts.date_id, facts.group_id, facts.index_value)
            if B.none(d) is not None and B.none(g) is not None]
    rows += [(ids[d], g, v) for (d, g), v in inserted.items()]
    changes = B.recalculated([(g, d, (d, g), v) for d, g, v in rows])
    want = sorted((dates[d], g, v, *changes[(d, g)]) for d, g, v in rows if d in dates)
    got = sorted((r.full_date, r.group_id, _frac(r.index_value), _frac(r.mom_change), _frac(r.yoy_change))
                 for r in catalog.stream_cpi_refresh(spark, root).collect())
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_csv_ingest_matches_plain_parser(spark, folder):
    root = data_dir(folder)
    files = B.read(root, "cpi_csv_files")
    want = []
    for name, text in zip(files.file_name, files.csv_text):
        for i, fields in enumerate(B.parse_csv(text)):
            if i == 0:
                continue
            fields = (fields + [None] * 5)[:5]
            want.append((name, i + 1, *fields))
    got = [tuple(r) for r in catalog.csv_ingest(spark, root).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_stage_csv_matches_ingest(spark):
    root = data_dir("odd")
    staged = catalog.stage_csv_exports(spark, root)
    ingested = catalog.csv_ingest(spark, root)
    assert staged.select("staging_id").distinct().count() == staged.count() == ingested.count()
    assert staged.filter("staging_id IS NULL").count() == 0
    cols = ["statistic_label", "month_year_text", "commodity_group", "unit", "value_text"]
    assert sorted(map(tuple, staged.select(cols).collect()), key=repr) == sorted(
        map(tuple, ingested.select(cols).collect()), key=repr)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_date_dim_build_ids_rise_with_month(spark, folder):
    root = data_dir(folder)
    lines = B.read(root, "cpi_export_lines")
    want = {m for m in map(B.month_of, map(B.none, lines.month_year_text)) if m is not None}
    got = catalog.date_dim_build(spark, root).orderBy("full_date").collect()
    assert {r.full_date for r in got} == want
    ids = [r.date_id for r in got]
    assert None not in ids and ids == sorted(ids) and len(set(ids)) == len(ids)
    for r in got:
        assert (r.month_num, r.quarter, r.year, r.is_year_start) == (
            r.full_date.month, (r.full_date.month - 1) // 3 + 1, r.full_date.year, r.full_date.month == 1)
        assert r.month_name == r.full_date.strftime("%B")


def test_surrogate_keys_are_stable_and_unique(spark):
    root = data_dir("sf0.001")
    a = catalog.surrogate_keys(spark, root)
    b = catalog.surrogate_keys(spark, root).repartition(3)
    assert a.select("record_id").distinct().count() == a.count()
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    top = B.read(root, "cpi_facts").record_id.max()
    assert a.filter(f"record_id <= {top}").count() == 0


def test_preview_rows_come_from_the_table(spark):
    root = data_dir("odd")
    got = catalog.preview(spark, root).collect()
    assert len(got) == 5
    table = {tuple(r) for r in spark.read.parquet(f"{root}/cpi_export_lines.parquet").collect()}
    assert all(tuple(r) in table for r in got)


def test_staging_publishes_length_checks(spark):
    from pricedex.plans import maintenance as M
    from pricedex.sources.store import Warehouse, new_work_root

    root = data_dir("odd")
    wh = Warehouse(spark, root, new_work_root(spark, "staging-test"))
    staged = M.stage_csv(wh, "NSO_CPI_PORTAL", catalog.NOW)
    checks = {r.column_name: (r.max_length, r.n_violations) for r in wh.table("cpi_staging_checks").collect()}
    assert set(checks) == {"source_system", "statistic_label", "commodity_group", "month_year_text", "unit",
                           "value_text"}
    for column, (limit, n) in checks.items():
        assert staged.filter(f"char_length({column}) > {limit}").count() == n


def test_clustered_facts_let_a_range_read_skip_files(spark):
    import glob

    import pyarrow.parquet as pq

    from pricedex.plans import maintenance as M
    from pricedex.sources.store import Warehouse, new_work_root

    root = data_dir("sf0.01")
    wh = Warehouse(spark, root, new_work_root(spark, "cluster-test"))
    M.cluster_facts(wh)
    folder, = wh.folders("cpi_facts")
    total = of_group = of_month = 0
    for path in glob.glob(f"{folder.removeprefix('file:')}/*.parquet"):
        meta = pq.ParquetFile(path).metadata
        names = [meta.schema.column(i).name for i in range(meta.num_columns)]
        g, d = names.index("group_id"), names.index("date_id")
        for k in range(meta.num_row_groups):
            rg = meta.row_group(k)
            total += rg.num_rows
            gs, ds = rg.column(g).statistics, rg.column(d).statistics
            of_group += rg.num_rows * (gs.min <= 5 <= gs.max and ds.min <= 350 and ds.max >= 300)
            of_month += rg.num_rows * (ds.min <= 320 <= ds.max)
    assert total == B.read(root, "cpi_facts").shape[0]
    assert of_group <= total / 8 and of_month <= total / 4


def _export(spark, *lines):
    """Made-up lines (file, line number, month, value) of one group, with its table of groups."""
    stamp = dt.datetime(2024, 1, 1)
    rows = [(f, n, S.CHOSEN_LABEL, month, "Food", value, stamp) for f, n, month, value in lines]
    columns = "file_name string, line_no long, statistic_label string, month_year_text string, commodity_group string, value_text string, landed_at timestamp"
    return spark.createDataFrame(rows, columns), spark.createDataFrame([(1, "Food")], "group_id long, group_name string")


def test_keys_of_more_lines_are_dealt_over_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(L, "LINES_PER_TASK", 1, raising=False)
    lines, groups = _export(
        spark, *[("a", n, "2020 January", "1.5") for n in (2, 2, 2)], *[("a", n, "2020 February", "2.5") for n in (3, 4, 4)],
        *[("a", n, "2020 March", "999999999") for n in (5, 5)], ("a", 6, "2020 April", "3.5"), ("b", 2, "2020 January", "1.7"), ("b", 3, "2020 May", "4"))
    held = spark.createDataFrame([(dt.date(2020, 4, 1), 1)] * 2, "full_date date, group_id long")
    keys = L.delivery_keys(lines, groups, held, L.delivery_order(lines.select("file_name", "landed_at").distinct()))
    assert keys.rdd.getNumPartitions() == 11
    got = {(r.seq, r.full_date.month): (r.n_lines, r.overflow, _frac(r.index_value)) for r in keys.collect()}
    assert got == {(1, 1): (1, False, Fraction(3, 2)), (1, 2): (2, False, Fraction(5, 2)), (1, 3): (1, True, None),
                   (2, 1): (1, False, Fraction(17, 10)), (2, 5): (1, False, Fraction(4))}


def test_failure_causes_of_more_lines_are_found_in_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(L, "LINES_PER_TASK", 1, raising=False)
    lines, groups = _export(
        spark, *[("a", n, "2020 January", "1.5") for n in (2, 2)], *[("a", n, "2020 February", "2.5") for n in (3, 4, 4)],
        *[("a", n, "2020 March", "999999999") for n in (5, 5)], *[("a", n, "2020 April", "3.5") for n in (6, 7)],
        *[("b", n, "2020 May", "999999999") for n in (2, 2, 3)], ("b", 4, "2020 February", "2.5"))
    months = spark.createDataFrame([(4, dt.date(2020, 4, 1))], "date_id long, full_date date")
    facts = spark.createDataFrame([(4, 1), (4, 1)], "date_id long, group_id long")
    causes = L.batch_failure_causes(lines, groups, months, facts)
    assert causes.rdd.getNumPartitions() == 13
    assert sorted((r.file_name, r.cause, r.full_date.month, r.n_lines) for r in causes.collect()) == [
        ("a", "oversized_value", 3, 1), ("a", "repeated_key", 2, 2),
        ("b", "oversized_value", 5, 1), ("b", "oversized_value", 5, 1), ("b", "repeated_key", 5, 2)]
