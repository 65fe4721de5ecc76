-- Lines surviving each stage of the load rules.
WITH s1 AS (SELECT * FROM cpi_export_lines),
s2 AS (SELECT * FROM s1 WHERE coalesce(lower(strip_accents(statistic_label)) = lower(strip_accents('Consumer Price Index (Base Month December 2023 = 100)')), false)),
s3 AS (SELECT * FROM s2 WHERE coalesce(regexp_matches(value_text, '^[0-9]+(\.[0-9]+)?$'), false)),
s4 AS (SELECT s3.*, g.group_id FROM s3 JOIN cpi_groups g ON lower(strip_accents(s3.commodity_group)) = lower(strip_accents(g.group_name))),
s5 AS (SELECT s4.*, (CASE WHEN regexp_matches(month_year_text, '^\s*([0-9]{4})\s+([A-Za-z]+)\s*$') AND (CASE lower(regexp_extract(month_year_text, '^\s*([0-9]{4})\s+([A-Za-z]+)\s*$', 2)) WHEN 'january' THEN 1 WHEN 'jan' THEN 1 WHEN 'february' THEN 2 WHEN 'feb' THEN 2 WHEN 'march' THEN 3 WHEN 'mar' THEN 3 WHEN 'april' THEN 4 WHEN 'apr' THEN 4 WHEN 'may' THEN 5 WHEN 'june' THEN 6 WHEN 'jun' THEN 6 WHEN 'july' THEN 7 WHEN 'jul' THEN 7 WHEN 'august' THEN 8 WHEN 'aug' THEN 8 WHEN 'september' THEN 9 WHEN 'sep' THEN 9 WHEN 'october' THEN 10 WHEN 'oct' THEN 10 WHEN 'november' THEN 11 WHEN 'nov' THEN 11 WHEN 'december' THEN 12 WHEN 'dec' THEN 12 END) IS NOT NULL THEN make_date(CAST(regexp_extract(month_year_text, '^\s*([0-9]{4})\s+([A-Za-z]+)\s*$', 1) AS INTEGER), (CASE lower(regexp_extract(month_year_text, '^\s*([0-9]{4})\s+([A-Za-z]+)\s*$', 2)) WHEN 'january' THEN 1 WHEN 'jan' THEN 1 WHEN 'february' THEN 2 WHEN 'feb' THEN 2 WHEN 'march' THEN 3 WHEN 'mar' THEN 3 WHEN 'april' THEN 4 WHEN 'apr' THEN 4 WHEN 'may' THEN 5 WHEN 'june' THEN 6 WHEN 'jun' THEN 6 WHEN 'july' THEN 7 WHEN 'jul' THEN 7 WHEN 'august' THEN 8 WHEN 'aug' THEN 8 WHEN 'september' THEN 9 WHEN 'sep' THEN 9 WHEN 'october' THEN 10 WHEN 'oct' THEN 10 WHEN 'november' THEN 11 WHEN 'nov' THEN 11 WHEN 'december' THEN 12 WHEN 'dec' THEN 12 END), 1) END) AS full_date FROM s4 WHERE (CASE WHEN regexp_matches(month_year_text, '^\s*([0-9]{4})\s+([A-Za-z]+)\s*$') AND (CASE lower(regexp_extract(month_year_text, '^\s*([0-9]{4})\s+([A-Za-z]+)\s*$', 2)) WHEN 'january' THEN 1 WHEN 'jan' THEN 1 WHEN 'february' THEN 2 WHEN 'feb' THEN 2 WHEN 'march' THEN 3 WHEN 'mar' THEN 3 WHEN 'april' THEN 4 WHEN 'apr' THEN 4 WHEN 'may' THEN 5 WHEN 'june' THEN 6 WHEN 'jun' THEN 6 WHEN 'july' THEN 7 WHEN 'jul' THEN 7 WHEN 'august' THEN 8 WHEN 'aug' THEN 8 WHEN 'september' THEN 9 WHEN 'sep' THEN 9 WHEN 'october' THEN 10 WHEN 'oct' THEN 10 WHEN 'november' THEN 11 WHEN 'nov' THEN 11 WHEN 'december' THEN 12 WHEN 'dec' THEN 12 END) IS NOT NULL THEN make_date(CAST(regexp_extract(month_year_text, '^\s*([0-9]{4})\s+([A-Za-z]+)\s*$', 1) AS INTEGER), (CASE lower(regexp_extract(month_year_text, '^\s*([0-9]{4})\s+([A-Za-z]+)\s*$', 2)) WHEN 'january' THEN 1 WHEN 'jan' THEN 1 WHEN 'february' THEN 2 WHEN 'feb' THEN 2 WHEN 'march' THEN 3 WHEN 'mar' THEN 3 WHEN 'april' THEN 4 WHEN 'apr' THEN 4 WHEN 'may' THEN 5 WHEN 'june' THEN 6 WHEN 'jun' THEN 6 WHEN 'july' THEN 7 WHEN 'jul' THEN 7 WHEN 'august' THEN 8 WHEN 'aug' THEN 8 WHEN 'september' THEN 9 WHEN 'sep' THEN 9 WHEN 'october' THEN 10 WHEN 'oct' THEN 10 WHEN 'november' THEN 11 WHEN 'nov' THEN 11 WHEN 'december' THEN 12 WHEN 'dec' THEN 12 END), 1) END) IS NOT NULL),
held AS (SELECT DISTINCT f.group_id, d.full_date FROM cpi_facts f JOIN cpi_months d ON f.date_id = d.date_id),
s6 AS (SELECT * FROM s5 WHERE NOT EXISTS (SELECT 1 FROM held h WHERE h.group_id = s5.group_id AND h.full_date = s5.full_date))
SELECT 1 AS stage_order, 'staged' AS stage, (SELECT count(*) FROM s1) AS n_rows
UNION ALL SELECT 2, 'chosen_series', (SELECT count(*) FROM s2)
UNION ALL SELECT 3, 'numeric', (SELECT count(*) FROM s3)
UNION ALL SELECT 4, 'known_group', (SELECT count(*) FROM s4)
UNION ALL SELECT 5, 'valid_month', (SELECT count(*) FROM s5)
UNION ALL SELECT 6, 'new_key', (SELECT count(*) FROM s6)
