-- Stored index values below zero in facts and summary.
SELECT 'cpi_facts' AS table_name, date_id, group_id, index_value, 'Index value cannot be negative' AS message
FROM cpi_facts WHERE index_value < 0
UNION ALL
SELECT 'cpi_summary', date_id, group_id, index_value, 'Index value cannot be negative'
FROM cpi_summary WHERE index_value < 0
