-- Each distinct numeric value text as a stored index, with an overflow flag.
SELECT value_text, CASE WHEN NOT (length(coalesce(nullif(ltrim(regexp_extract(value_text, '^([0-9]+)', 1), '0'), ''), '0')) > 8 OR (coalesce(nullif(ltrim(regexp_extract(value_text, '^([0-9]+)', 1), '0'), ''), '0') = '99999999' AND left(rpad(left(regexp_extract(value_text, '\.([0-9]+)$', 1), 18), 3, '0'), 3) >= '995')) THEN CAST(round(CAST(coalesce(nullif(ltrim(regexp_extract(value_text, '^([0-9]+)', 1), '0'), ''), '0') || '.' || rpad(left(regexp_extract(value_text, '\.([0-9]+)$', 1), 18), 3, '0') AS DECIMAL(38,18)), 2) AS DECIMAL(10,2)) END AS index_value, (length(coalesce(nullif(ltrim(regexp_extract(value_text, '^([0-9]+)', 1), '0'), ''), '0')) > 8 OR (coalesce(nullif(ltrim(regexp_extract(value_text, '^([0-9]+)', 1), '0'), ''), '0') = '99999999' AND left(rpad(left(regexp_extract(value_text, '\.([0-9]+)$', 1), 18), 3, '0'), 3) >= '995')) AS overflow
FROM (SELECT DISTINCT value_text FROM cpi_export_lines WHERE coalesce(regexp_matches(value_text, '^[0-9]+(\.[0-9]+)?$'), false))
