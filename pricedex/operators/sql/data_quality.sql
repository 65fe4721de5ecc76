-- One violation count per warehouse check.
WITH fm AS (SELECT DISTINCT f.group_id, d.full_date FROM cpi_facts f JOIN cpi_months d ON f.date_id = d.date_id
            WHERE f.group_id IS NOT NULL),
b AS (SELECT group_id, min(full_date) AS lo, max(full_date) AS hi, count(*) AS n FROM fm GROUP BY group_id),
f AS (SELECT * FROM cpi_facts WHERE date_id IS NOT NULL AND group_id IS NOT NULL),
s AS (SELECT * FROM cpi_summary WHERE date_id IS NOT NULL AND group_id IS NOT NULL),
fk AS (SELECT DISTINCT date_id, group_id FROM f),
sk AS (SELECT DISTINCT date_id, group_id FROM s)
SELECT 'duplicate_fact_keys' AS check_name,
       (SELECT count(*) FROM (SELECT 1 FROM f GROUP BY date_id, group_id HAVING count(*) > 1)) AS n_violations
UNION ALL SELECT 'orphan_dates', (SELECT count(*) FROM cpi_facts WHERE date_id IS NOT NULL AND date_id NOT IN (SELECT date_id FROM cpi_months WHERE date_id IS NOT NULL))
UNION ALL SELECT 'orphan_groups', (SELECT count(*) FROM cpi_facts WHERE group_id IS NOT NULL AND group_id NOT IN (SELECT group_id FROM cpi_groups WHERE group_id IS NOT NULL))
UNION ALL SELECT 'orphan_batches', (SELECT count(*) FROM cpi_facts WHERE batch_id IS NOT NULL AND batch_id NOT IN (SELECT log_id FROM cpi_load_log WHERE log_id IS NOT NULL))
UNION ALL SELECT 'null_index', (SELECT count(*) FROM cpi_facts WHERE index_value IS NULL)
UNION ALL SELECT 'negative_index', (SELECT count(*) FROM cpi_facts WHERE index_value < 0)
UNION ALL SELECT 'missing_months', (SELECT coalesce(sum((year(hi) * 12 + month(hi)) - (year(lo) * 12 + month(lo)) + 1 - n), 0) FROM b)
UNION ALL SELECT 'summary_missing', (SELECT count(*) FROM fk WHERE NOT EXISTS (SELECT 1 FROM sk WHERE sk.date_id = fk.date_id AND sk.group_id = fk.group_id))
UNION ALL SELECT 'summary_extra', (SELECT count(*) FROM sk WHERE NOT EXISTS (SELECT 1 FROM fk WHERE sk.date_id = fk.date_id AND sk.group_id = fk.group_id))
UNION ALL SELECT 'summary_mismatch', (SELECT count(*) FROM (SELECT DISTINCT f.date_id, f.group_id FROM f JOIN s ON f.date_id = s.date_id AND f.group_id = s.group_id
   WHERE f.index_value IS DISTINCT FROM s.index_value OR f.mom_change IS DISTINCT FROM s.mom_change OR f.yoy_change IS DISTINCT FROM s.yoy_change))
