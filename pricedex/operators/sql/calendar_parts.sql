-- Calendar columns of every month named in the exports.
WITH m AS (SELECT DISTINCT (CASE WHEN regexp_matches(month_year_text, '^\s*([0-9]{4})\s+([A-Za-z]+)\s*$') AND (CASE lower(regexp_extract(month_year_text, '^\s*([0-9]{4})\s+([A-Za-z]+)\s*$', 2)) WHEN 'january' THEN 1 WHEN 'jan' THEN 1 WHEN 'february' THEN 2 WHEN 'feb' THEN 2 WHEN 'march' THEN 3 WHEN 'mar' THEN 3 WHEN 'april' THEN 4 WHEN 'apr' THEN 4 WHEN 'may' THEN 5 WHEN 'june' THEN 6 WHEN 'jun' THEN 6 WHEN 'july' THEN 7 WHEN 'jul' THEN 7 WHEN 'august' THEN 8 WHEN 'aug' THEN 8 WHEN 'september' THEN 9 WHEN 'sep' THEN 9 WHEN 'october' THEN 10 WHEN 'oct' THEN 10 WHEN 'november' THEN 11 WHEN 'nov' THEN 11 WHEN 'december' THEN 12 WHEN 'dec' THEN 12 END) IS NOT NULL THEN make_date(CAST(regexp_extract(month_year_text, '^\s*([0-9]{4})\s+([A-Za-z]+)\s*$', 1) AS INTEGER), (CASE lower(regexp_extract(month_year_text, '^\s*([0-9]{4})\s+([A-Za-z]+)\s*$', 2)) WHEN 'january' THEN 1 WHEN 'jan' THEN 1 WHEN 'february' THEN 2 WHEN 'feb' THEN 2 WHEN 'march' THEN 3 WHEN 'mar' THEN 3 WHEN 'april' THEN 4 WHEN 'apr' THEN 4 WHEN 'may' THEN 5 WHEN 'june' THEN 6 WHEN 'jun' THEN 6 WHEN 'july' THEN 7 WHEN 'jul' THEN 7 WHEN 'august' THEN 8 WHEN 'aug' THEN 8 WHEN 'september' THEN 9 WHEN 'sep' THEN 9 WHEN 'october' THEN 10 WHEN 'oct' THEN 10 WHEN 'november' THEN 11 WHEN 'nov' THEN 11 WHEN 'december' THEN 12 WHEN 'dec' THEN 12 END), 1) END) AS full_date FROM cpi_export_lines)
SELECT full_date, CAST(month(full_date) AS INTEGER) AS month_num, monthname(full_date) AS month_name,
       CAST(quarter(full_date) AS INTEGER) AS quarter, CAST(year(full_date) AS INTEGER) AS year,
       month(full_date) = 1 AS is_year_start
FROM m WHERE full_date IS NOT NULL
