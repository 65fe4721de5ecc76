-- Rows 13 to 32 of the All Items history in month-id order.
SELECT CAST(row_number() OVER (ORDER BY date_id NULLS FIRST, record_id) AS INTEGER) AS position,
       record_id, date_id, group_id, index_value, mom_change, yoy_change
FROM (SELECT * FROM cpi_facts WHERE group_id = 1 ORDER BY date_id NULLS FIRST, record_id LIMIT 20 OFFSET 12)
ORDER BY position
