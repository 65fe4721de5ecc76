-- All groups in June 2024: index, change, rank among groups and gap to the headline change.
WITH j AS (
  SELECT g.group_id, g.group_name, g.group_category, f.index_value, f.yoy_change
  FROM cpi_facts f JOIN cpi_months d ON f.date_id = d.date_id JOIN cpi_groups g ON f.group_id = g.group_id
  WHERE d.full_date = DATE '2024-06-01'),
h AS (SELECT max(yoy_change) AS head FROM j WHERE group_id = 1),
r AS (SELECT group_id, yoy_change, CAST(dense_rank() OVER (ORDER BY yoy_change DESC) AS INTEGER) AS yoy_rank
      FROM j WHERE group_id <> 1 AND yoy_change IS NOT NULL)
SELECT j.group_id, j.group_name, j.group_category, j.index_value, j.yoy_change, r.yoy_rank,
       CAST(j.yoy_change - h.head AS DECIMAL(7,2)) AS gap_to_headline
FROM j CROSS JOIN h LEFT JOIN r ON j.group_id = r.group_id AND j.yoy_change = r.yoy_change
