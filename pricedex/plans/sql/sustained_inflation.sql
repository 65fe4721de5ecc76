-- Latest twelve months per group: facts, mean and lowest change, months in alert.
WITH j AS (
  SELECT g.group_id, g.group_name, d.full_date, f.yoy_change
  FROM cpi_facts f JOIN cpi_months d ON f.date_id = d.date_id JOIN cpi_groups g ON f.group_id = g.group_id),
l AS (SELECT max(full_date) AS latest_date FROM j)
SELECT j.group_id, any_value(j.group_name) AS group_name, count(*) AS n_months,
       CASE WHEN count(j.yoy_change) > 0 THEN CAST(CAST(CASE WHEN sum(CAST(j.yoy_change * 100 AS BIGINT)) >= 0 THEN (2 * sum(CAST(j.yoy_change * 100 AS BIGINT)) + count(j.yoy_change)) // (2 * count(j.yoy_change)) ELSE -((2 * (-sum(CAST(j.yoy_change * 100 AS BIGINT))) + count(j.yoy_change)) // (2 * count(j.yoy_change))) END AS DECIMAL(18,0)) * 0.01 AS DECIMAL(6,2)) END AS mean_yoy,
       min(j.yoy_change) AS min_yoy, count(*) FILTER (WHERE j.yoy_change > 5) AS n_alert_months
FROM j, l
WHERE j.full_date > l.latest_date - INTERVAL 12 MONTH AND j.full_date <= l.latest_date
GROUP BY j.group_id
