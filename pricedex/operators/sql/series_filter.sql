-- Export lines of the index series the warehouse loads, repeats kept.
SELECT * FROM cpi_export_lines WHERE coalesce(lower(strip_accents(statistic_label)) = lower(strip_accents('Consumer Price Index (Base Month December 2023 = 100)')), false)
