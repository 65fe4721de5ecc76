-- Row counts of the landed tables.
SELECT 'cpi_export_lines' AS table_name, count(*) AS n_rows FROM cpi_export_lines
UNION ALL SELECT 'cpi_months', count(*) FROM cpi_months
UNION ALL SELECT 'cpi_groups', count(*) FROM cpi_groups
UNION ALL SELECT 'cpi_facts', count(*) FROM cpi_facts
UNION ALL SELECT 'cpi_summary', count(*) FROM cpi_summary
UNION ALL SELECT 'cpi_load_log', count(*) FROM cpi_load_log
