-- The five earliest and five latest months.
SELECT 'earliest' AS side, CAST(row_number() OVER (ORDER BY full_date) AS INTEGER) AS position, date_id, full_date
FROM (SELECT * FROM cpi_months WHERE full_date IS NOT NULL ORDER BY full_date LIMIT 5)
UNION ALL
SELECT 'latest' AS side, CAST(row_number() OVER (ORDER BY full_date DESC) AS INTEGER) AS position, date_id, full_date
FROM (SELECT * FROM cpi_months WHERE full_date IS NOT NULL ORDER BY full_date DESC LIMIT 5)
