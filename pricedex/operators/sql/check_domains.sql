-- Violations of the declared text lengths, enumerations and NOT NULL rules, one count per rule.
SELECT 'label_length' AS rule_name, count(*) FILTER (WHERE length(statistic_label) > 200) AS n_violations FROM cpi_export_lines
UNION ALL SELECT 'group_length', count(*) FILTER (WHERE length(commodity_group) > 150) FROM cpi_export_lines
UNION ALL SELECT 'month_length', count(*) FILTER (WHERE length(month_year_text) > 20) FROM cpi_export_lines
UNION ALL SELECT 'unit_length', count(*) FILTER (WHERE length(unit) > 50) FROM cpi_export_lines
UNION ALL SELECT 'value_length', count(*) FILTER (WHERE length(value_text) > 50) FROM cpi_export_lines
UNION ALL SELECT 'source_length', count(*) FILTER (WHERE length(source_system) > 50) FROM cpi_export_lines
UNION ALL SELECT 'group_name_length', count(*) FILTER (WHERE length(group_name) > 150) FROM cpi_groups
UNION ALL SELECT 'group_category_domain', count(*) FILTER (WHERE group_category NOT IN ('Food', 'Housing', 'Transport',
  'Clothing', 'Health', 'Education', 'Recreation', 'Communications', 'Restaurants', 'Miscellaneous', 'Alcohol_Tobacco',
  'Furnishings', 'Other')) FROM cpi_groups
UNION ALL SELECT 'load_type_domain', count(*) FILTER (WHERE load_type NOT IN ('FULL', 'INCREMENTAL')) FROM cpi_load_log
UNION ALL SELECT 'status_domain', count(*) FILTER (WHERE status NOT IN ('SUCCESS', 'FAILED', 'PARTIAL')) FROM cpi_load_log
UNION ALL SELECT 'error_message_length', count(*) FILTER (WHERE length(error_message) > 500) FROM cpi_load_log
UNION ALL SELECT 'batch_id_not_null', count(*) FILTER (WHERE batch_id IS NULL) FROM cpi_facts
