-- Index divided by its seasonal factor: the mean ratio of value to centred twelve-month average per calendar month.
WITH v AS (
  SELECT f.record_id, d.full_date, f.group_id, f.index_value
  FROM cpi_facts f JOIN cpi_months d ON f.date_id = d.date_id
  WHERE f.group_id IS NOT NULL AND f.index_value > 0
  QUALIFY row_number() OVER (PARTITION BY f.group_id, d.full_date ORDER BY f.record_id) = 1),
t AS (
  SELECT a.group_id, a.full_date, CAST(a.index_value AS DOUBLE) AS value,
         sum(CAST(b.index_value AS DOUBLE) * CASE WHEN abs(datediff('month', a.full_date, b.full_date)) = 6 THEN 0.5 ELSE 1 END) / 12 AS trend
  FROM v a JOIN v b ON a.group_id = b.group_id AND b.full_date BETWEEN a.full_date - INTERVAL 6 MONTH AND a.full_date + INTERVAL 6 MONTH
  GROUP BY a.group_id, a.full_date, a.index_value HAVING count(*) = 13),
m AS (SELECT group_id, month(full_date) AS month_num, avg(value / trend) AS mean_ratio FROM t GROUP BY ALL),
s AS (SELECT group_id, avg(mean_ratio) AS mean_of_means FROM m GROUP BY group_id HAVING count(*) = 12)
SELECT v.record_id, v.full_date, v.group_id, v.index_value, m.mean_ratio / s.mean_of_means AS seasonal_factor,
       CAST(v.index_value AS DOUBLE) / (m.mean_ratio / s.mean_of_means) AS adjusted_index
FROM v LEFT JOIN s ON v.group_id = s.group_id LEFT JOIN m ON s.group_id = m.group_id AND month(v.full_date) = m.month_num
