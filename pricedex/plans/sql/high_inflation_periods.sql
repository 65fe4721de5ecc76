-- Each unbroken run of calendar months above 5% per group: a month in alert starts one if the month before is not in alert.
WITH j AS (
  SELECT g.group_id, g.group_name, d.full_date, f.yoy_change
  FROM cpi_facts f JOIN cpi_months d ON f.date_id = d.date_id JOIN cpi_groups g ON f.group_id = g.group_id
  WHERE f.yoy_change IS NOT NULL),
a AS (SELECT group_id, group_name, full_date, max(yoy_change) AS yoy FROM j WHERE yoy_change > 5 GROUP BY ALL),
s AS (SELECT group_id, full_date AS first_month FROM a
      WHERE NOT EXISTS (SELECT 1 FROM a b WHERE b.group_id = a.group_id AND b.full_date = a.full_date - INTERVAL 1 MONTH)),
p AS (SELECT a.*, (SELECT max(s.first_month) FROM s WHERE s.group_id = a.group_id AND s.first_month <= a.full_date) AS first_month FROM a)
SELECT group_id, group_name, first_month, max(full_date) AS last_month, count(*) AS n_months, max(yoy) AS peak_yoy,
       arg_min(full_date, (-yoy, full_date)) AS peak_month,
       NOT EXISTS (SELECT 1 FROM j WHERE j.group_id = p.group_id AND j.full_date > max(p.full_date)) AS ongoing
FROM p GROUP BY group_id, group_name, first_month
