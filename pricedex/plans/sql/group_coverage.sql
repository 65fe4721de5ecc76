-- First and last month, months held, months missing and NULL values per group.
SELECT g.group_id, any_value(g.group_name) AS group_name, any_value(g.group_category) AS group_category,
       min(d.full_date) AS first_date, max(d.full_date) AS last_date, count(*) AS n_months,
       (year(max(d.full_date)) * 12 + month(max(d.full_date))) - (year(min(d.full_date)) * 12 + month(min(d.full_date))) + 1 - count(*) AS n_missing,
       count(*) FILTER (WHERE f.index_value IS NULL) AS n_null_index
FROM cpi_facts f JOIN cpi_months d ON f.date_id = d.date_id JOIN cpi_groups g ON f.group_id = g.group_id
GROUP BY g.group_id
