-- Each exact group spelling with its lines and deliveries.
SELECT commodity_group, count(*) AS n_lines, count(DISTINCT (file_name, landed_at)) AS n_deliveries
FROM cpi_export_lines GROUP BY commodity_group
