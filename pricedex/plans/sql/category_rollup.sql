-- Groups reporting, mean, highest and alerting year-over-year change per category and month, All Items left out.
SELECT g.group_category, d.full_date, count(*) AS n_groups,
       CASE WHEN count(f.yoy_change) > 0 THEN CAST(CAST(CASE WHEN sum(CAST(f.yoy_change * 100 AS BIGINT)) >= 0 THEN (2 * sum(CAST(f.yoy_change * 100 AS BIGINT)) + count(f.yoy_change)) // (2 * count(f.yoy_change)) ELSE -((2 * (-sum(CAST(f.yoy_change * 100 AS BIGINT))) + count(f.yoy_change)) // (2 * count(f.yoy_change))) END AS DECIMAL(18,0)) * 0.01 AS DECIMAL(6,2)) END AS mean_yoy,
       max(f.yoy_change) AS max_yoy, count(*) FILTER (WHERE f.yoy_change > 5.0) AS n_alert_groups
FROM cpi_facts f JOIN cpi_months d ON f.date_id = d.date_id JOIN cpi_groups g ON f.group_id = g.group_id
WHERE f.group_id <> 1
GROUP BY g.group_category, d.full_date
