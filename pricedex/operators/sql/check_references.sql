-- Foreign-key values of facts and summary with no parent row.
SELECT 'cpi_facts' AS table_name, 'date_id' AS column_name, date_id AS missing_value, count(*) AS n_rows
FROM cpi_facts WHERE date_id IS NOT NULL AND date_id NOT IN (SELECT date_id FROM cpi_months WHERE date_id IS NOT NULL) GROUP BY date_id
UNION ALL
SELECT 'cpi_facts', 'group_id', group_id, count(*)
FROM cpi_facts WHERE group_id IS NOT NULL AND group_id NOT IN (SELECT group_id FROM cpi_groups WHERE group_id IS NOT NULL) GROUP BY group_id
UNION ALL
SELECT 'cpi_facts', 'batch_id', batch_id, count(*)
FROM cpi_facts WHERE batch_id IS NOT NULL AND batch_id NOT IN (SELECT log_id FROM cpi_load_log WHERE log_id IS NOT NULL) GROUP BY batch_id
UNION ALL
SELECT 'cpi_summary', 'date_id', date_id, count(*)
FROM cpi_summary WHERE date_id IS NOT NULL AND date_id NOT IN (SELECT date_id FROM cpi_months WHERE date_id IS NOT NULL) GROUP BY date_id
UNION ALL
SELECT 'cpi_summary', 'group_id', group_id, count(*)
FROM cpi_summary WHERE group_id IS NOT NULL AND group_id NOT IN (SELECT group_id FROM cpi_groups WHERE group_id IS NOT NULL) GROUP BY group_id
