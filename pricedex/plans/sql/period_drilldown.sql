-- Mean index and change per group at year, quarter and month level.
WITH j AS (
  SELECT f.group_id, d.year, d.quarter, d.month_num, f.index_value, f.yoy_change
  FROM cpi_facts f JOIN cpi_months d ON f.date_id = d.date_id JOIN cpi_groups g ON f.group_id = g.group_id)
SELECT 'year' AS level, group_id, year, CAST(NULL AS INTEGER) AS quarter, CAST(NULL AS INTEGER) AS month_num,
       CASE WHEN count(index_value) > 0 THEN CAST(CAST(CASE WHEN sum(CAST(index_value * 100 AS BIGINT)) >= 0 THEN (2 * sum(CAST(index_value * 100 AS BIGINT)) + count(index_value)) // (2 * count(index_value)) ELSE -((2 * (-sum(CAST(index_value * 100 AS BIGINT))) + count(index_value)) // (2 * count(index_value))) END AS DECIMAL(18,0)) * 0.01 AS DECIMAL(10,2)) END AS mean_index, CASE WHEN count(yoy_change) > 0 THEN CAST(CAST(CASE WHEN sum(CAST(yoy_change * 100 AS BIGINT)) >= 0 THEN (2 * sum(CAST(yoy_change * 100 AS BIGINT)) + count(yoy_change)) // (2 * count(yoy_change)) ELSE -((2 * (-sum(CAST(yoy_change * 100 AS BIGINT))) + count(yoy_change)) // (2 * count(yoy_change))) END AS DECIMAL(18,0)) * 0.01 AS DECIMAL(6,2)) END AS mean_yoy, count(*) AS n_facts
FROM j GROUP BY group_id, year
UNION ALL
SELECT 'quarter', group_id, year, quarter, NULL,
       CASE WHEN count(index_value) > 0 THEN CAST(CAST(CASE WHEN sum(CAST(index_value * 100 AS BIGINT)) >= 0 THEN (2 * sum(CAST(index_value * 100 AS BIGINT)) + count(index_value)) // (2 * count(index_value)) ELSE -((2 * (-sum(CAST(index_value * 100 AS BIGINT))) + count(index_value)) // (2 * count(index_value))) END AS DECIMAL(18,0)) * 0.01 AS DECIMAL(10,2)) END, CASE WHEN count(yoy_change) > 0 THEN CAST(CAST(CASE WHEN sum(CAST(yoy_change * 100 AS BIGINT)) >= 0 THEN (2 * sum(CAST(yoy_change * 100 AS BIGINT)) + count(yoy_change)) // (2 * count(yoy_change)) ELSE -((2 * (-sum(CAST(yoy_change * 100 AS BIGINT))) + count(yoy_change)) // (2 * count(yoy_change))) END AS DECIMAL(18,0)) * 0.01 AS DECIMAL(6,2)) END, count(*)
FROM j GROUP BY group_id, year, quarter
UNION ALL
SELECT 'month', group_id, year, quarter, month_num,
       CASE WHEN count(index_value) > 0 THEN CAST(CAST(CASE WHEN sum(CAST(index_value * 100 AS BIGINT)) >= 0 THEN (2 * sum(CAST(index_value * 100 AS BIGINT)) + count(index_value)) // (2 * count(index_value)) ELSE -((2 * (-sum(CAST(index_value * 100 AS BIGINT))) + count(index_value)) // (2 * count(index_value))) END AS DECIMAL(18,0)) * 0.01 AS DECIMAL(10,2)) END, CASE WHEN count(yoy_change) > 0 THEN CAST(CAST(CASE WHEN sum(CAST(yoy_change * 100 AS BIGINT)) >= 0 THEN (2 * sum(CAST(yoy_change * 100 AS BIGINT)) + count(yoy_change)) // (2 * count(yoy_change)) ELSE -((2 * (-sum(CAST(yoy_change * 100 AS BIGINT))) + count(yoy_change)) // (2 * count(yoy_change))) END AS DECIMAL(18,0)) * 0.01 AS DECIMAL(6,2)) END, count(*)
FROM j GROUP BY group_id, year, quarter, month_num
