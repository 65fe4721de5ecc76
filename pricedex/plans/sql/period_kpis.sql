-- First, last, lowest, highest and mean index per group over 2020-2024, and the change over the period.
WITH j AS (
  SELECT g.group_id, g.group_name, d.full_date, f.index_value
  FROM cpi_facts f JOIN cpi_months d ON f.date_id = d.date_id JOIN cpi_groups g ON f.group_id = g.group_id
  WHERE d.full_date BETWEEN DATE '2020-01-01' AND DATE '2024-12-31' AND f.index_value IS NOT NULL),
a AS (
  SELECT group_id, any_value(group_name) AS group_name,
         min(full_date) AS first_date, arg_min(index_value, full_date) AS first_index,
         max(full_date) AS last_date, arg_max(index_value, full_date) AS last_index,
         min(index_value) AS min_index, max(index_value) AS max_index,
         CASE WHEN count(index_value) > 0 THEN CAST(CAST(CASE WHEN sum(CAST(index_value * 100 AS BIGINT)) >= 0 THEN (2 * sum(CAST(index_value * 100 AS BIGINT)) + count(index_value)) // (2 * count(index_value)) ELSE -((2 * (-sum(CAST(index_value * 100 AS BIGINT))) + count(index_value)) // (2 * count(index_value))) END AS DECIMAL(18,0)) * 0.01 AS DECIMAL(10,2)) END AS mean_index, count(*) AS n_months
  FROM j GROUP BY group_id)
SELECT *, (CASE WHEN CAST(first_index * 100 AS BIGINT) <> 0 AND abs((sign(((CAST(last_index * 100 AS BIGINT) - CAST(first_index * 100 AS BIGINT)) * 10000)) * sign(CAST(first_index * 100 AS BIGINT)) * ((abs(((CAST(last_index * 100 AS BIGINT) - CAST(first_index * 100 AS BIGINT)) * 10000)) * 2 + abs(CAST(first_index * 100 AS BIGINT))) // (abs(CAST(first_index * 100 AS BIGINT)) * 2)))) <= 999999 THEN CAST(CAST((sign(((CAST(last_index * 100 AS BIGINT) - CAST(first_index * 100 AS BIGINT)) * 10000)) * sign(CAST(first_index * 100 AS BIGINT)) * ((abs(((CAST(last_index * 100 AS BIGINT) - CAST(first_index * 100 AS BIGINT)) * 10000)) * 2 + abs(CAST(first_index * 100 AS BIGINT))) // (abs(CAST(first_index * 100 AS BIGINT)) * 2))) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(6,2)) END) AS period_change FROM a
