"""The monthly report: the datasets of all dashboard pages, built from one state of the warehouse and published together."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricedex.operators import exports as X
from pricedex.operators import quality as Q
from pricedex.plans import dashboard as D
from pricedex.plans import maintenance as M
from pricedex.plans import reports as R
from pricedex.sources.store import Warehouse

#: Dashboard pages and their datasets.
PAGES = {
    "Executive Summary": ["headline_kpis", "headline_trend", "latest_yoy_by_group"],
    "Trend Analysis": ["period_drilldown", "period_kpis"],
    "Commodity Comparison": ["commodity_comparison"],
    "Inflation Alerts": ["inflation_alerts", "alert_distribution"],
    "ETL Monitoring": ["load_history", "data_quality", "load_stage_counts"],
}


def report_table(dataset: str) -> str:
    """The warehouse table that holds a published dataset."""
    return f"report_{dataset}"


def publish_report(wh: Warehouse, now: dt.datetime, start: dt.date, end: dt.date) -> DataFrame:
    """Recalculate all changes, bring them into the summary and publish every dataset, in one commit.

    So the report always agrees with the stored facts, and a run that dies leaves the old facts and the old report. The period
    KPIs run from ``start`` to ``end``; the commodity comparison shows the latest month. Returns page, dataset and n_rows, one
    row per dataset.
    """
    with wh.transaction():
        facts = M.renew_facts(wh, wh.facts, now)
        star = facts, wh.months, wh.groups

        def publish(dataset: str, rows: DataFrame) -> DataFrame:
            return wh.publish(report_table(dataset), rows)

        latest = publish("headline_kpis", D.headline_kpis(*star)).first()["latest_date"]
        publish("headline_trend", R.headline_trend(facts, wh.months, D.HEADLINE_GROUP))
        publish("latest_yoy_by_group", D.latest_yoy_by_group(*star))
        publish("period_drilldown", D.period_drilldown(*star))
        publish("period_kpis", D.period_kpis(*star, start, end))
        publish("commodity_comparison", D.commodity_comparison(*star, latest))
        publish("inflation_alerts", R.inflation_alerts(*star))
        publish("alert_distribution", D.alert_distribution(*star))
        publish("load_history", D.load_history(wh.load_log))
        publish("data_quality", Q.data_quality(facts, wh.summary, wh.months, wh.groups, wh.load_log))
        publish("load_stage_counts", X.load_stage_counts(wh.export_lines, wh.groups, wh.months, facts))
        published = read_report(wh)
    return reduce(DataFrame.unionByName, [
        published[dataset].agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(page).alias("page"), F.lit(dataset).alias("dataset"), "n_rows")
        for page, datasets in PAGES.items() for dataset in datasets])


def read_report(wh: Warehouse) -> dict[str, DataFrame]:
    """All datasets of the report published last, even if a new one is published in the meantime. No datasets before the first."""
    tables = wh.tables([report_table(d) for datasets in PAGES.values() for d in datasets])
    return {name.removeprefix("report_"): rows for name, rows in tables.items()}
