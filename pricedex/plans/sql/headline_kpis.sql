-- The latest month's All Items values and level, and the other groups in alert that month.
WITH j AS (
  SELECT f.group_id, d.full_date, f.index_value, f.mom_change, f.yoy_change
  FROM cpi_facts f JOIN cpi_months d ON f.date_id = d.date_id JOIN cpi_groups g ON f.group_id = g.group_id),
l AS (SELECT max(full_date) AS latest_date FROM j),
h AS (SELECT j.* FROM j, l WHERE j.group_id = 1 AND j.full_date = l.latest_date)
SELECT l.latest_date, h.index_value, h.mom_change, h.yoy_change,
       CASE WHEN h.yoy_change IS NULL THEN 'No Data' WHEN h.yoy_change < 0 THEN 'Deflation'
            WHEN h.yoy_change <= 2 THEN 'Low' WHEN h.yoy_change <= 5 THEN 'Moderate' ELSE 'High' END AS inflation_level,
       (SELECT count(DISTINCT j.group_id) FROM j, l WHERE j.full_date = l.latest_date AND j.group_id <> 1 AND j.yoy_change > 5) AS groups_in_alert
FROM l LEFT JOIN h ON TRUE
