-- Each exact statistic label with its lines and deliveries.
SELECT statistic_label, count(*) AS n_lines, count(DISTINCT (file_name, landed_at)) AS n_deliveries
FROM cpi_export_lines GROUP BY statistic_label
