-- The whole history of the All Items index.
SELECT d.full_date, f.index_value, f.mom_change, f.yoy_change
FROM cpi_facts f
JOIN cpi_months d ON f.date_id = d.date_id
WHERE f.group_id = 1
ORDER BY d.full_date
