-- Alert months and peak change per group and year.
SELECT g.group_id, any_value(g.group_name) AS group_name, d.year, count(*) AS n_alert_months, max(f.yoy_change) AS peak_yoy
FROM cpi_facts f JOIN cpi_months d ON f.date_id = d.date_id JOIN cpi_groups g ON f.group_id = g.group_id
WHERE f.yoy_change > 5.0
GROUP BY g.group_id, d.year
