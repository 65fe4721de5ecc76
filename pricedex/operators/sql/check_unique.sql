-- Key values held by two or more rows.
SELECT 'cpi_facts' AS table_name, 'record_id' AS key_columns, CAST(record_id AS VARCHAR) AS key_text, count(*) AS n_rows
FROM cpi_facts WHERE record_id IS NOT NULL GROUP BY record_id HAVING count(*) > 1
UNION ALL
SELECT 'cpi_facts', 'date_id,group_id', CAST(date_id AS VARCHAR) || ',' || CAST(group_id AS VARCHAR), count(*)
FROM cpi_facts WHERE date_id IS NOT NULL AND group_id IS NOT NULL GROUP BY date_id, group_id HAVING count(*) > 1
UNION ALL
SELECT 'cpi_summary', 'date_id,group_id', CAST(date_id AS VARCHAR) || ',' || CAST(group_id AS VARCHAR), count(*)
FROM cpi_summary WHERE date_id IS NOT NULL AND group_id IS NOT NULL GROUP BY date_id, group_id HAVING count(*) > 1
UNION ALL
SELECT 'cpi_months', 'date_id', CAST(date_id AS VARCHAR), count(*)
FROM cpi_months WHERE date_id IS NOT NULL GROUP BY date_id HAVING count(*) > 1
UNION ALL
SELECT 'cpi_months', 'full_date', strftime(full_date, '%Y-%m-%d'), count(*)
FROM cpi_months WHERE full_date IS NOT NULL GROUP BY full_date HAVING count(*) > 1
UNION ALL
SELECT 'cpi_groups', 'group_id', CAST(group_id AS VARCHAR), count(*)
FROM cpi_groups WHERE group_id IS NOT NULL GROUP BY group_id HAVING count(*) > 1
UNION ALL
SELECT 'cpi_groups', 'group_name', lower(strip_accents(group_name)), count(*)
FROM cpi_groups WHERE group_name IS NOT NULL GROUP BY lower(strip_accents(group_name)) HAVING count(*) > 1
UNION ALL
SELECT 'cpi_load_log', 'log_id', CAST(log_id AS VARCHAR), count(*)
FROM cpi_load_log WHERE log_id IS NOT NULL GROUP BY log_id HAVING count(*) > 1
