-- Each group's greatest 2022 year-over-year change and the earliest month holding it.
WITH y AS (
  SELECT g.group_id, g.group_name, d.full_date, f.yoy_change
  FROM cpi_facts f JOIN cpi_months d ON f.date_id = d.date_id JOIN cpi_groups g ON f.group_id = g.group_id
  WHERE d.year = 2022 AND f.yoy_change IS NOT NULL),
p AS (SELECT group_id, max(yoy_change) AS peak_yoy FROM y GROUP BY group_id)
SELECT y.group_id, any_value(y.group_name) AS group_name, p.peak_yoy, min(y.full_date) AS peak_date
FROM y JOIN p ON y.group_id = p.group_id AND y.yoy_change = p.peak_yoy
GROUP BY y.group_id, p.peak_yoy
