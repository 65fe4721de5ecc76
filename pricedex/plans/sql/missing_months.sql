-- Calendar months strictly between a group's first and last fact month that it has no fact for.
WITH j AS (SELECT DISTINCT f.group_id, d.full_date FROM cpi_facts f JOIN cpi_months d ON f.date_id = d.date_id),
b AS (SELECT group_id, min(full_date) AS lo, max(full_date) AS hi FROM j GROUP BY group_id),
s AS (SELECT group_id, CAST(unnest(generate_series(lo + INTERVAL 1 MONTH, hi - INTERVAL 1 MONTH, INTERVAL 1 MONTH)) AS DATE) AS full_date
      FROM b WHERE group_id IS NOT NULL AND hi > lo + INTERVAL 1 MONTH)
SELECT s.group_id, s.full_date FROM s ANTI JOIN j ON s.group_id IS NOT DISTINCT FROM j.group_id AND s.full_date = j.full_date
