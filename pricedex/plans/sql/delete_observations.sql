-- Row counts before and after removing month 512 of All Items, and the month when unused.
WITH f AS (SELECT * FROM cpi_facts WHERE NOT (date_id = 512 AND group_id = 1) OR date_id IS NULL OR group_id IS NULL),
s AS (SELECT * FROM cpi_summary WHERE NOT (date_id = 512 AND group_id = 1)),
used AS (SELECT (SELECT count(*) FROM f WHERE date_id = 512) + (SELECT count(*) FROM s WHERE date_id = 512) AS n)
SELECT 'cpi_facts' AS table_name, (SELECT count(*) FROM cpi_facts) AS rows_before, (SELECT count(*) FROM f) AS rows_after
UNION ALL SELECT 'cpi_summary', (SELECT count(*) FROM cpi_summary), (SELECT count(*) FROM s)
UNION ALL SELECT 'cpi_months', (SELECT count(*) FROM cpi_months),
  (SELECT count(*) FROM cpi_months WHERE (SELECT n FROM used) > 0 OR date_id IS DISTINCT FROM 512)
