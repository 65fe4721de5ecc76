-- Keys where the summary differs from the facts.
WITH f AS (SELECT * FROM cpi_facts WHERE date_id IS NOT NULL AND group_id IS NOT NULL),
s AS (SELECT * FROM cpi_summary WHERE date_id IS NOT NULL AND group_id IS NOT NULL)
SELECT coalesce(f.date_id, s.date_id) AS date_id, coalesce(f.group_id, s.group_id) AS group_id,
       CASE WHEN s.date_id IS NULL THEN 'missing' WHEN f.date_id IS NULL THEN 'extra' ELSE 'mismatch' END AS kind,
       f.index_value AS fact_index, s.index_value AS summary_index
FROM f FULL JOIN s ON f.date_id = s.date_id AND f.group_id = s.group_id
WHERE s.date_id IS NULL OR f.date_id IS NULL
   OR f.index_value IS DISTINCT FROM s.index_value OR f.mom_change IS DISTINCT FROM s.mom_change
   OR f.yoy_change IS DISTINCT FROM s.yoy_change
