-- The summary cell of All Items for October 2025.
SELECT s.* FROM cpi_summary s
WHERE s.group_id = 1 AND s.date_id IN (SELECT date_id FROM cpi_months WHERE full_date = DATE '2025-10-01')
