-- Every fact with the inflation level of its stored change.
SELECT record_id, yoy_change,
       CASE WHEN yoy_change IS NULL THEN 'No Data'
            WHEN yoy_change < 0 THEN 'Deflation'
            WHEN yoy_change <= 2 THEN 'Low'
            WHEN yoy_change <= 5 THEN 'Moderate'
            ELSE 'High' END AS inflation_level
FROM cpi_facts
