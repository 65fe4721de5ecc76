-- Every fact with changes recomputed against the row 1 and 12 before it in its group.
WITH k AS (
  SELECT record_id, index_value,
         lag(index_value, 1) OVER (PARTITION BY group_id ORDER BY date_id) AS prev_1, lag(index_value, 12) OVER (PARTITION BY group_id ORDER BY date_id) AS prev_12
  FROM cpi_facts WHERE group_id IS NOT NULL AND date_id IS NOT NULL)
SELECT f.record_id, f.batch_id, f.date_id, f.group_id, f.index_value,
       (CASE WHEN CAST(k.prev_1 * 100 AS BIGINT) <> 0 AND abs((sign(((CAST(k.index_value * 100 AS BIGINT) - CAST(k.prev_1 * 100 AS BIGINT)) * 10000)) * sign(CAST(k.prev_1 * 100 AS BIGINT)) * ((abs(((CAST(k.index_value * 100 AS BIGINT) - CAST(k.prev_1 * 100 AS BIGINT)) * 10000)) * 2 + abs(CAST(k.prev_1 * 100 AS BIGINT))) // (abs(CAST(k.prev_1 * 100 AS BIGINT)) * 2)))) <= 999999 THEN CAST(CAST((sign(((CAST(k.index_value * 100 AS BIGINT) - CAST(k.prev_1 * 100 AS BIGINT)) * 10000)) * sign(CAST(k.prev_1 * 100 AS BIGINT)) * ((abs(((CAST(k.index_value * 100 AS BIGINT) - CAST(k.prev_1 * 100 AS BIGINT)) * 10000)) * 2 + abs(CAST(k.prev_1 * 100 AS BIGINT))) // (abs(CAST(k.prev_1 * 100 AS BIGINT)) * 2))) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(6,2)) END) AS mom_change,
       (CASE WHEN CAST(k.prev_12 * 100 AS BIGINT) <> 0 AND abs((sign(((CAST(k.index_value * 100 AS BIGINT) - CAST(k.prev_12 * 100 AS BIGINT)) * 10000)) * sign(CAST(k.prev_12 * 100 AS BIGINT)) * ((abs(((CAST(k.index_value * 100 AS BIGINT) - CAST(k.prev_12 * 100 AS BIGINT)) * 10000)) * 2 + abs(CAST(k.prev_12 * 100 AS BIGINT))) // (abs(CAST(k.prev_12 * 100 AS BIGINT)) * 2)))) <= 999999 THEN CAST(CAST((sign(((CAST(k.index_value * 100 AS BIGINT) - CAST(k.prev_12 * 100 AS BIGINT)) * 10000)) * sign(CAST(k.prev_12 * 100 AS BIGINT)) * ((abs(((CAST(k.index_value * 100 AS BIGINT) - CAST(k.prev_12 * 100 AS BIGINT)) * 10000)) * 2 + abs(CAST(k.prev_12 * 100 AS BIGINT))) // (abs(CAST(k.prev_12 * 100 AS BIGINT)) * 2))) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(6,2)) END) AS yoy_change,
       f.load_timestamp
FROM cpi_facts f LEFT JOIN k ON f.record_id = k.record_id
