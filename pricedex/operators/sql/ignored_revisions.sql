-- Facts whose stored value differs from a value the exports carry for the same key.
WITH r AS (
  SELECT d.date_id, g.group_id, l.landed_at, CASE WHEN NOT (length(coalesce(nullif(ltrim(regexp_extract(l.value_text, '^([0-9]+)', 1), '0'), ''), '0')) > 8 OR (coalesce(nullif(ltrim(regexp_extract(l.value_text, '^([0-9]+)', 1), '0'), ''), '0') = '99999999' AND left(rpad(left(regexp_extract(l.value_text, '\.([0-9]+)$', 1), 18), 3, '0'), 3) >= '995')) THEN CAST(round(CAST(coalesce(nullif(ltrim(regexp_extract(l.value_text, '^([0-9]+)', 1), '0'), ''), '0') || '.' || rpad(left(regexp_extract(l.value_text, '\.([0-9]+)$', 1), 18), 3, '0') AS DECIMAL(38,18)), 2) AS DECIMAL(10,2)) END AS index_value
  FROM cpi_export_lines l
  JOIN cpi_groups g ON lower(strip_accents(l.commodity_group)) = lower(strip_accents(g.group_name))
  JOIN cpi_months d ON d.full_date = (CASE WHEN regexp_matches(l.month_year_text, '^\s*([0-9]{4})\s+([A-Za-z]+)\s*$') AND (CASE lower(regexp_extract(l.month_year_text, '^\s*([0-9]{4})\s+([A-Za-z]+)\s*$', 2)) WHEN 'january' THEN 1 WHEN 'jan' THEN 1 WHEN 'february' THEN 2 WHEN 'feb' THEN 2 WHEN 'march' THEN 3 WHEN 'mar' THEN 3 WHEN 'april' THEN 4 WHEN 'apr' THEN 4 WHEN 'may' THEN 5 WHEN 'june' THEN 6 WHEN 'jun' THEN 6 WHEN 'july' THEN 7 WHEN 'jul' THEN 7 WHEN 'august' THEN 8 WHEN 'aug' THEN 8 WHEN 'september' THEN 9 WHEN 'sep' THEN 9 WHEN 'october' THEN 10 WHEN 'oct' THEN 10 WHEN 'november' THEN 11 WHEN 'nov' THEN 11 WHEN 'december' THEN 12 WHEN 'dec' THEN 12 END) IS NOT NULL THEN make_date(CAST(regexp_extract(l.month_year_text, '^\s*([0-9]{4})\s+([A-Za-z]+)\s*$', 1) AS INTEGER), (CASE lower(regexp_extract(l.month_year_text, '^\s*([0-9]{4})\s+([A-Za-z]+)\s*$', 2)) WHEN 'january' THEN 1 WHEN 'jan' THEN 1 WHEN 'february' THEN 2 WHEN 'feb' THEN 2 WHEN 'march' THEN 3 WHEN 'mar' THEN 3 WHEN 'april' THEN 4 WHEN 'apr' THEN 4 WHEN 'may' THEN 5 WHEN 'june' THEN 6 WHEN 'jun' THEN 6 WHEN 'july' THEN 7 WHEN 'jul' THEN 7 WHEN 'august' THEN 8 WHEN 'aug' THEN 8 WHEN 'september' THEN 9 WHEN 'sep' THEN 9 WHEN 'october' THEN 10 WHEN 'oct' THEN 10 WHEN 'november' THEN 11 WHEN 'nov' THEN 11 WHEN 'december' THEN 12 WHEN 'dec' THEN 12 END), 1) END)
  WHERE coalesce(lower(strip_accents(l.statistic_label)) = lower(strip_accents('Consumer Price Index (Base Month December 2023 = 100)')), false) AND coalesce(regexp_matches(l.value_text, '^[0-9]+(\.[0-9]+)?$'), false))
SELECT f.date_id, f.group_id, f.index_value AS stored_index, r.index_value AS export_index,
       count(*) AS n_lines, min(r.landed_at) AS first_landed_at
FROM cpi_facts f JOIN r ON f.date_id = r.date_id AND f.group_id = r.group_id
WHERE f.index_value IS NOT NULL AND r.index_value <> f.index_value
GROUP BY f.date_id, f.group_id, f.index_value, r.index_value
