-- Index a year earlier and year-to-date mean index per group and month.
WITH j AS (
  SELECT f.group_id, d.full_date, f.index_value
  FROM cpi_facts f JOIN cpi_months d ON f.date_id = d.date_id)
SELECT a.group_id, a.full_date, a.index_value,
       (SELECT max(b.index_value) FROM j b
         WHERE b.group_id IS NOT DISTINCT FROM a.group_id AND b.full_date = a.full_date - INTERVAL 12 MONTH) AS index_last_year,
       (SELECT CASE WHEN count(c.index_value) > 0 THEN CAST(CAST(CASE WHEN sum(CAST(c.index_value * 100 AS BIGINT)) >= 0 THEN (2 * sum(CAST(c.index_value * 100 AS BIGINT)) + count(c.index_value)) // (2 * count(c.index_value)) ELSE -((2 * (-sum(CAST(c.index_value * 100 AS BIGINT))) + count(c.index_value)) // (2 * count(c.index_value))) END AS DECIMAL(18,0)) * 0.01 AS DECIMAL(10,2)) END FROM j c
         WHERE c.group_id IS NOT DISTINCT FROM a.group_id AND year(c.full_date) = year(a.full_date) AND c.full_date <= a.full_date) AS ytd_mean_index
FROM j a
