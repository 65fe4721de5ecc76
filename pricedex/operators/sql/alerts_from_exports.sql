-- Groups and months of 2022 with year-over-year change above 5%, from the exports alone.
WITH k AS (
  SELECT (CASE WHEN regexp_matches(l.month_year_text, '^\s*([0-9]{4})\s+([A-Za-z]+)\s*$') AND (CASE lower(regexp_extract(l.month_year_text, '^\s*([0-9]{4})\s+([A-Za-z]+)\s*$', 2)) WHEN 'january' THEN 1 WHEN 'jan' THEN 1 WHEN 'february' THEN 2 WHEN 'feb' THEN 2 WHEN 'march' THEN 3 WHEN 'mar' THEN 3 WHEN 'april' THEN 4 WHEN 'apr' THEN 4 WHEN 'may' THEN 5 WHEN 'june' THEN 6 WHEN 'jun' THEN 6 WHEN 'july' THEN 7 WHEN 'jul' THEN 7 WHEN 'august' THEN 8 WHEN 'aug' THEN 8 WHEN 'september' THEN 9 WHEN 'sep' THEN 9 WHEN 'october' THEN 10 WHEN 'oct' THEN 10 WHEN 'november' THEN 11 WHEN 'nov' THEN 11 WHEN 'december' THEN 12 WHEN 'dec' THEN 12 END) IS NOT NULL THEN make_date(CAST(regexp_extract(l.month_year_text, '^\s*([0-9]{4})\s+([A-Za-z]+)\s*$', 1) AS INTEGER), (CASE lower(regexp_extract(l.month_year_text, '^\s*([0-9]{4})\s+([A-Za-z]+)\s*$', 2)) WHEN 'january' THEN 1 WHEN 'jan' THEN 1 WHEN 'february' THEN 2 WHEN 'feb' THEN 2 WHEN 'march' THEN 3 WHEN 'mar' THEN 3 WHEN 'april' THEN 4 WHEN 'apr' THEN 4 WHEN 'may' THEN 5 WHEN 'june' THEN 6 WHEN 'jun' THEN 6 WHEN 'july' THEN 7 WHEN 'jul' THEN 7 WHEN 'august' THEN 8 WHEN 'aug' THEN 8 WHEN 'september' THEN 9 WHEN 'sep' THEN 9 WHEN 'october' THEN 10 WHEN 'oct' THEN 10 WHEN 'november' THEN 11 WHEN 'nov' THEN 11 WHEN 'december' THEN 12 WHEN 'dec' THEN 12 END), 1) END) AS full_date, g.group_id, l.landed_at, l.file_name, l.line_no, CASE WHEN NOT (length(coalesce(nullif(ltrim(regexp_extract(l.value_text, '^([0-9]+)', 1), '0'), ''), '0')) > 8 OR (coalesce(nullif(ltrim(regexp_extract(l.value_text, '^([0-9]+)', 1), '0'), ''), '0') = '99999999' AND left(rpad(left(regexp_extract(l.value_text, '\.([0-9]+)$', 1), 18), 3, '0'), 3) >= '995')) THEN CAST(round(CAST(coalesce(nullif(ltrim(regexp_extract(l.value_text, '^([0-9]+)', 1), '0'), ''), '0') || '.' || rpad(left(regexp_extract(l.value_text, '\.([0-9]+)$', 1), 18), 3, '0') AS DECIMAL(38,18)), 2) AS DECIMAL(10,2)) END AS index_value
  FROM cpi_export_lines l
  JOIN cpi_groups g ON lower(strip_accents(l.commodity_group)) = lower(strip_accents(g.group_name))
  WHERE coalesce(lower(strip_accents(l.statistic_label)) = lower(strip_accents('Consumer Price Index (Base Month December 2023 = 100)')), false) AND coalesce(regexp_matches(l.value_text, '^[0-9]+(\.[0-9]+)?$'), false) AND (CASE WHEN regexp_matches(l.month_year_text, '^\s*([0-9]{4})\s+([A-Za-z]+)\s*$') AND (CASE lower(regexp_extract(l.month_year_text, '^\s*([0-9]{4})\s+([A-Za-z]+)\s*$', 2)) WHEN 'january' THEN 1 WHEN 'jan' THEN 1 WHEN 'february' THEN 2 WHEN 'feb' THEN 2 WHEN 'march' THEN 3 WHEN 'mar' THEN 3 WHEN 'april' THEN 4 WHEN 'apr' THEN 4 WHEN 'may' THEN 5 WHEN 'june' THEN 6 WHEN 'jun' THEN 6 WHEN 'july' THEN 7 WHEN 'jul' THEN 7 WHEN 'august' THEN 8 WHEN 'aug' THEN 8 WHEN 'september' THEN 9 WHEN 'sep' THEN 9 WHEN 'october' THEN 10 WHEN 'oct' THEN 10 WHEN 'november' THEN 11 WHEN 'nov' THEN 11 WHEN 'december' THEN 12 WHEN 'dec' THEN 12 END) IS NOT NULL THEN make_date(CAST(regexp_extract(l.month_year_text, '^\s*([0-9]{4})\s+([A-Za-z]+)\s*$', 1) AS INTEGER), (CASE lower(regexp_extract(l.month_year_text, '^\s*([0-9]{4})\s+([A-Za-z]+)\s*$', 2)) WHEN 'january' THEN 1 WHEN 'jan' THEN 1 WHEN 'february' THEN 2 WHEN 'feb' THEN 2 WHEN 'march' THEN 3 WHEN 'mar' THEN 3 WHEN 'april' THEN 4 WHEN 'apr' THEN 4 WHEN 'may' THEN 5 WHEN 'june' THEN 6 WHEN 'jun' THEN 6 WHEN 'july' THEN 7 WHEN 'jul' THEN 7 WHEN 'august' THEN 8 WHEN 'aug' THEN 8 WHEN 'september' THEN 9 WHEN 'sep' THEN 9 WHEN 'october' THEN 10 WHEN 'oct' THEN 10 WHEN 'november' THEN 11 WHEN 'nov' THEN 11 WHEN 'december' THEN 12 WHEN 'dec' THEN 12 END), 1) END) IS NOT NULL),
v AS (SELECT full_date, group_id, arg_min(index_value, (landed_at, file_name, line_no)) AS index_value
      FROM k GROUP BY full_date, group_id),
y AS (SELECT full_date, group_id,
             (CASE WHEN CAST(lag(index_value, 12) OVER (PARTITION BY group_id ORDER BY full_date) * 100 AS BIGINT) <> 0 AND abs((sign(((CAST(index_value * 100 AS BIGINT) - CAST(lag(index_value, 12) OVER (PARTITION BY group_id ORDER BY full_date) * 100 AS BIGINT)) * 10000)) * sign(CAST(lag(index_value, 12) OVER (PARTITION BY group_id ORDER BY full_date) * 100 AS BIGINT)) * ((abs(((CAST(index_value * 100 AS BIGINT) - CAST(lag(index_value, 12) OVER (PARTITION BY group_id ORDER BY full_date) * 100 AS BIGINT)) * 10000)) * 2 + abs(CAST(lag(index_value, 12) OVER (PARTITION BY group_id ORDER BY full_date) * 100 AS BIGINT))) // (abs(CAST(lag(index_value, 12) OVER (PARTITION BY group_id ORDER BY full_date) * 100 AS BIGINT)) * 2)))) <= 999999 THEN CAST(CAST((sign(((CAST(index_value * 100 AS BIGINT) - CAST(lag(index_value, 12) OVER (PARTITION BY group_id ORDER BY full_date) * 100 AS BIGINT)) * 10000)) * sign(CAST(lag(index_value, 12) OVER (PARTITION BY group_id ORDER BY full_date) * 100 AS BIGINT)) * ((abs(((CAST(index_value * 100 AS BIGINT) - CAST(lag(index_value, 12) OVER (PARTITION BY group_id ORDER BY full_date) * 100 AS BIGINT)) * 10000)) * 2 + abs(CAST(lag(index_value, 12) OVER (PARTITION BY group_id ORDER BY full_date) * 100 AS BIGINT))) // (abs(CAST(lag(index_value, 12) OVER (PARTITION BY group_id ORDER BY full_date) * 100 AS BIGINT)) * 2))) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(6,2)) END) AS yoy_change
      FROM v)
SELECT g.group_name, y.full_date, y.yoy_change
FROM y JOIN cpi_groups g ON y.group_id = g.group_id
WHERE year(y.full_date) = 2022 AND y.yoy_change > 5.0
ORDER BY y.yoy_change DESC, g.group_name, y.full_date
