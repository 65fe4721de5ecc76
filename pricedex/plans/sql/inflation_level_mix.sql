-- Facts per year and inflation level, All Items excluded.
SELECT d.year,
       CASE WHEN f.yoy_change IS NULL THEN 'No Data' WHEN f.yoy_change < 0 THEN 'Deflation'
            WHEN f.yoy_change <= 2 THEN 'Low' WHEN f.yoy_change <= 5 THEN 'Moderate' ELSE 'High' END AS inflation_level,
       count(*) AS n_facts
FROM cpi_facts f JOIN cpi_months d ON f.date_id = d.date_id
WHERE f.group_id IS DISTINCT FROM 1
GROUP BY ALL
