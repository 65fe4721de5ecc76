-- Repeated new keys and oversized values of each delivery, judged alone against the facts.
WITH held AS (SELECT DISTINCT f.group_id, d.full_date FROM cpi_facts f JOIN cpi_months d ON f.date_id = d.date_id),
k AS (
  SELECT l.file_name, l.landed_at, l.line_no, (CASE WHEN regexp_matches(l.month_year_text, '^\s*([0-9]{4})\s+([A-Za-z]+)\s*$') AND (CASE lower(regexp_extract(l.month_year_text, '^\s*([0-9]{4})\s+([A-Za-z]+)\s*$', 2)) WHEN 'january' THEN 1 WHEN 'jan' THEN 1 WHEN 'february' THEN 2 WHEN 'feb' THEN 2 WHEN 'march' THEN 3 WHEN 'mar' THEN 3 WHEN 'april' THEN 4 WHEN 'apr' THEN 4 WHEN 'may' THEN 5 WHEN 'june' THEN 6 WHEN 'jun' THEN 6 WHEN 'july' THEN 7 WHEN 'jul' THEN 7 WHEN 'august' THEN 8 WHEN 'aug' THEN 8 WHEN 'september' THEN 9 WHEN 'sep' THEN 9 WHEN 'october' THEN 10 WHEN 'oct' THEN 10 WHEN 'november' THEN 11 WHEN 'nov' THEN 11 WHEN 'december' THEN 12 WHEN 'dec' THEN 12 END) IS NOT NULL THEN make_date(CAST(regexp_extract(l.month_year_text, '^\s*([0-9]{4})\s+([A-Za-z]+)\s*$', 1) AS INTEGER), (CASE lower(regexp_extract(l.month_year_text, '^\s*([0-9]{4})\s+([A-Za-z]+)\s*$', 2)) WHEN 'january' THEN 1 WHEN 'jan' THEN 1 WHEN 'february' THEN 2 WHEN 'feb' THEN 2 WHEN 'march' THEN 3 WHEN 'mar' THEN 3 WHEN 'april' THEN 4 WHEN 'apr' THEN 4 WHEN 'may' THEN 5 WHEN 'june' THEN 6 WHEN 'jun' THEN 6 WHEN 'july' THEN 7 WHEN 'jul' THEN 7 WHEN 'august' THEN 8 WHEN 'aug' THEN 8 WHEN 'september' THEN 9 WHEN 'sep' THEN 9 WHEN 'october' THEN 10 WHEN 'oct' THEN 10 WHEN 'november' THEN 11 WHEN 'nov' THEN 11 WHEN 'december' THEN 12 WHEN 'dec' THEN 12 END), 1) END) AS full_date, g.group_id, (length(coalesce(nullif(ltrim(regexp_extract(l.value_text, '^([0-9]+)', 1), '0'), ''), '0')) > 8 OR (coalesce(nullif(ltrim(regexp_extract(l.value_text, '^([0-9]+)', 1), '0'), ''), '0') = '99999999' AND left(rpad(left(regexp_extract(l.value_text, '\.([0-9]+)$', 1), 18), 3, '0'), 3) >= '995')) AS overflow
  FROM (SELECT DISTINCT * FROM cpi_export_lines) l
  JOIN cpi_groups g ON lower(strip_accents(l.commodity_group)) = lower(strip_accents(g.group_name))
  WHERE coalesce(lower(strip_accents(l.statistic_label)) = lower(strip_accents('Consumer Price Index (Base Month December 2023 = 100)')), false) AND coalesce(regexp_matches(l.value_text, '^[0-9]+(\.[0-9]+)?$'), false) AND (CASE WHEN regexp_matches(l.month_year_text, '^\s*([0-9]{4})\s+([A-Za-z]+)\s*$') AND (CASE lower(regexp_extract(l.month_year_text, '^\s*([0-9]{4})\s+([A-Za-z]+)\s*$', 2)) WHEN 'january' THEN 1 WHEN 'jan' THEN 1 WHEN 'february' THEN 2 WHEN 'feb' THEN 2 WHEN 'march' THEN 3 WHEN 'mar' THEN 3 WHEN 'april' THEN 4 WHEN 'apr' THEN 4 WHEN 'may' THEN 5 WHEN 'june' THEN 6 WHEN 'jun' THEN 6 WHEN 'july' THEN 7 WHEN 'jul' THEN 7 WHEN 'august' THEN 8 WHEN 'aug' THEN 8 WHEN 'september' THEN 9 WHEN 'sep' THEN 9 WHEN 'october' THEN 10 WHEN 'oct' THEN 10 WHEN 'november' THEN 11 WHEN 'nov' THEN 11 WHEN 'december' THEN 12 WHEN 'dec' THEN 12 END) IS NOT NULL THEN make_date(CAST(regexp_extract(l.month_year_text, '^\s*([0-9]{4})\s+([A-Za-z]+)\s*$', 1) AS INTEGER), (CASE lower(regexp_extract(l.month_year_text, '^\s*([0-9]{4})\s+([A-Za-z]+)\s*$', 2)) WHEN 'january' THEN 1 WHEN 'jan' THEN 1 WHEN 'february' THEN 2 WHEN 'feb' THEN 2 WHEN 'march' THEN 3 WHEN 'mar' THEN 3 WHEN 'april' THEN 4 WHEN 'apr' THEN 4 WHEN 'may' THEN 5 WHEN 'june' THEN 6 WHEN 'jun' THEN 6 WHEN 'july' THEN 7 WHEN 'jul' THEN 7 WHEN 'august' THEN 8 WHEN 'aug' THEN 8 WHEN 'september' THEN 9 WHEN 'sep' THEN 9 WHEN 'october' THEN 10 WHEN 'oct' THEN 10 WHEN 'november' THEN 11 WHEN 'nov' THEN 11 WHEN 'december' THEN 12 WHEN 'dec' THEN 12 END), 1) END) IS NOT NULL),
n AS (SELECT * FROM k WHERE NOT EXISTS (SELECT 1 FROM held h WHERE h.group_id = k.group_id AND h.full_date = k.full_date))
SELECT file_name, landed_at, 'repeated_key' AS cause, full_date, group_id, count(*) AS n_lines
FROM n GROUP BY file_name, landed_at, full_date, group_id HAVING count(*) >= 2
UNION ALL
SELECT file_name, landed_at, 'oversized_value', full_date, group_id, 1 FROM n WHERE overflow
