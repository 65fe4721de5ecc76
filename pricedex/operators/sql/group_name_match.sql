-- Each distinct group spelling with the group it names and its line count.
WITH s AS (SELECT commodity_group, count(*) AS n_lines FROM cpi_export_lines
           WHERE commodity_group IS NOT NULL GROUP BY commodity_group)
SELECT s.commodity_group, g.group_id, s.n_lines
FROM s LEFT JOIN cpi_groups g ON lower(strip_accents(s.commodity_group)) = lower(strip_accents(g.group_name))
