-- Lines of the chosen series that the load rules drop, with the first failing reason.
WITH c AS (
  SELECT l.*, EXISTS (SELECT 1 FROM cpi_groups g WHERE lower(strip_accents(l.commodity_group)) = lower(strip_accents(g.group_name))) AS known
  FROM cpi_export_lines l WHERE coalesce(lower(strip_accents(l.statistic_label)) = lower(strip_accents('Consumer Price Index (Base Month December 2023 = 100)')), false))
SELECT file_name, line_no, landed_at,
       CASE WHEN NOT coalesce(regexp_matches(value_text, '^[0-9]+(\.[0-9]+)?$'), false) THEN 'not_numeric'
            WHEN NOT coalesce(known, false) THEN 'unknown_group'
            ELSE 'bad_month' END AS reason,
       commodity_group, month_year_text, value_text
FROM c
WHERE NOT coalesce(regexp_matches(value_text, '^[0-9]+(\.[0-9]+)?$'), false) OR NOT coalesce(known, false) OR (CASE WHEN regexp_matches(month_year_text, '^\s*([0-9]{4})\s+([A-Za-z]+)\s*$') AND (CASE lower(regexp_extract(month_year_text, '^\s*([0-9]{4})\s+([A-Za-z]+)\s*$', 2)) WHEN 'january' THEN 1 WHEN 'jan' THEN 1 WHEN 'february' THEN 2 WHEN 'feb' THEN 2 WHEN 'march' THEN 3 WHEN 'mar' THEN 3 WHEN 'april' THEN 4 WHEN 'apr' THEN 4 WHEN 'may' THEN 5 WHEN 'june' THEN 6 WHEN 'jun' THEN 6 WHEN 'july' THEN 7 WHEN 'jul' THEN 7 WHEN 'august' THEN 8 WHEN 'aug' THEN 8 WHEN 'september' THEN 9 WHEN 'sep' THEN 9 WHEN 'october' THEN 10 WHEN 'oct' THEN 10 WHEN 'november' THEN 11 WHEN 'nov' THEN 11 WHEN 'december' THEN 12 WHEN 'dec' THEN 12 END) IS NOT NULL THEN make_date(CAST(regexp_extract(month_year_text, '^\s*([0-9]{4})\s+([A-Za-z]+)\s*$', 1) AS INTEGER), (CASE lower(regexp_extract(month_year_text, '^\s*([0-9]{4})\s+([A-Za-z]+)\s*$', 2)) WHEN 'january' THEN 1 WHEN 'jan' THEN 1 WHEN 'february' THEN 2 WHEN 'feb' THEN 2 WHEN 'march' THEN 3 WHEN 'mar' THEN 3 WHEN 'april' THEN 4 WHEN 'apr' THEN 4 WHEN 'may' THEN 5 WHEN 'june' THEN 6 WHEN 'jun' THEN 6 WHEN 'july' THEN 7 WHEN 'jul' THEN 7 WHEN 'august' THEN 8 WHEN 'aug' THEN 8 WHEN 'september' THEN 9 WHEN 'sep' THEN 9 WHEN 'october' THEN 10 WHEN 'oct' THEN 10 WHEN 'november' THEN 11 WHEN 'nov' THEN 11 WHEN 'december' THEN 12 WHEN 'dec' THEN 12 END), 1) END) IS NULL
