-- The summary after upserting every keyed fact, stamped at the job's clock.
WITH f AS (SELECT * FROM cpi_facts WHERE date_id IS NOT NULL AND group_id IS NOT NULL)
SELECT f.date_id, f.group_id, f.index_value, f.mom_change, f.yoy_change, TIMESTAMP '2027-01-01 00:00:00' AS last_updated FROM f
UNION ALL
SELECT s.* FROM cpi_summary s
WHERE NOT EXISTS (SELECT 1 FROM f WHERE f.date_id = s.date_id AND f.group_id = s.group_id)
