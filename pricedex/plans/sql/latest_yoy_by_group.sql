-- Each group's latest month with its stored change and level.
WITH j AS (
  SELECT g.group_id, g.group_name, d.full_date, f.yoy_change,
         max(d.full_date) OVER (PARTITION BY g.group_id) AS last_date
  FROM cpi_facts f JOIN cpi_months d ON f.date_id = d.date_id JOIN cpi_groups g ON f.group_id = g.group_id)
SELECT group_id, group_name, full_date, yoy_change,
       CASE WHEN yoy_change IS NULL THEN 'No Data' WHEN yoy_change < 0 THEN 'Deflation'
            WHEN yoy_change <= 2 THEN 'Low' WHEN yoy_change <= 5 THEN 'Moderate' ELSE 'High' END AS inflation_level
FROM j WHERE full_date = last_date
