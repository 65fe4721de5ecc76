-- Changes against the fact exactly one and twelve calendar months earlier, NULL across gaps.
WITH j AS (SELECT f.record_id, f.group_id, f.index_value, d.full_date
           FROM cpi_facts f LEFT JOIN cpi_months d ON f.date_id = d.date_id)
SELECT a.record_id, a.full_date, a.group_id,
       (CASE WHEN CAST((SELECT max(b.index_value) FROM j b WHERE b.group_id = a.group_id AND b.full_date = a.full_date - INTERVAL 1 MONTH) * 100 AS BIGINT) <> 0 AND abs((sign(((CAST(a.index_value * 100 AS BIGINT) - CAST((SELECT max(b.index_value) FROM j b WHERE b.group_id = a.group_id AND b.full_date = a.full_date - INTERVAL 1 MONTH) * 100 AS BIGINT)) * 10000)) * sign(CAST((SELECT max(b.index_value) FROM j b WHERE b.group_id = a.group_id AND b.full_date = a.full_date - INTERVAL 1 MONTH) * 100 AS BIGINT)) * ((abs(((CAST(a.index_value * 100 AS BIGINT) - CAST((SELECT max(b.index_value) FROM j b WHERE b.group_id = a.group_id AND b.full_date = a.full_date - INTERVAL 1 MONTH) * 100 AS BIGINT)) * 10000)) * 2 + abs(CAST((SELECT max(b.index_value) FROM j b WHERE b.group_id = a.group_id AND b.full_date = a.full_date - INTERVAL 1 MONTH) * 100 AS BIGINT))) // (abs(CAST((SELECT max(b.index_value) FROM j b WHERE b.group_id = a.group_id AND b.full_date = a.full_date - INTERVAL 1 MONTH) * 100 AS BIGINT)) * 2)))) <= 999999 THEN CAST(CAST((sign(((CAST(a.index_value * 100 AS BIGINT) - CAST((SELECT max(b.index_value) FROM j b WHERE b.group_id = a.group_id AND b.full_date = a.full_date - INTERVAL 1 MONTH) * 100 AS BIGINT)) * 10000)) * sign(CAST((SELECT max(b.index_value) FROM j b WHERE b.group_id = a.group_id AND b.full_date = a.full_date - INTERVAL 1 MONTH) * 100 AS BIGINT)) * ((abs(((CAST(a.index_value * 100 AS BIGINT) - CAST((SELECT max(b.index_value) FROM j b WHERE b.group_id = a.group_id AND b.full_date = a.full_date - INTERVAL 1 MONTH) * 100 AS BIGINT)) * 10000)) * 2 + abs(CAST((SELECT max(b.index_value) FROM j b WHERE b.group_id = a.group_id AND b.full_date = a.full_date - INTERVAL 1 MONTH) * 100 AS BIGINT))) // (abs(CAST((SELECT max(b.index_value) FROM j b WHERE b.group_id = a.group_id AND b.full_date = a.full_date - INTERVAL 1 MONTH) * 100 AS BIGINT)) * 2))) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(6,2)) END) AS mom_change,
       (CASE WHEN CAST((SELECT max(c.index_value) FROM j c WHERE c.group_id = a.group_id AND c.full_date = a.full_date - INTERVAL 12 MONTH) * 100 AS BIGINT) <> 0 AND abs((sign(((CAST(a.index_value * 100 AS BIGINT) - CAST((SELECT max(c.index_value) FROM j c WHERE c.group_id = a.group_id AND c.full_date = a.full_date - INTERVAL 12 MONTH) * 100 AS BIGINT)) * 10000)) * sign(CAST((SELECT max(c.index_value) FROM j c WHERE c.group_id = a.group_id AND c.full_date = a.full_date - INTERVAL 12 MONTH) * 100 AS BIGINT)) * ((abs(((CAST(a.index_value * 100 AS BIGINT) - CAST((SELECT max(c.index_value) FROM j c WHERE c.group_id = a.group_id AND c.full_date = a.full_date - INTERVAL 12 MONTH) * 100 AS BIGINT)) * 10000)) * 2 + abs(CAST((SELECT max(c.index_value) FROM j c WHERE c.group_id = a.group_id AND c.full_date = a.full_date - INTERVAL 12 MONTH) * 100 AS BIGINT))) // (abs(CAST((SELECT max(c.index_value) FROM j c WHERE c.group_id = a.group_id AND c.full_date = a.full_date - INTERVAL 12 MONTH) * 100 AS BIGINT)) * 2)))) <= 999999 THEN CAST(CAST((sign(((CAST(a.index_value * 100 AS BIGINT) - CAST((SELECT max(c.index_value) FROM j c WHERE c.group_id = a.group_id AND c.full_date = a.full_date - INTERVAL 12 MONTH) * 100 AS BIGINT)) * 10000)) * sign(CAST((SELECT max(c.index_value) FROM j c WHERE c.group_id = a.group_id AND c.full_date = a.full_date - INTERVAL 12 MONTH) * 100 AS BIGINT)) * ((abs(((CAST(a.index_value * 100 AS BIGINT) - CAST((SELECT max(c.index_value) FROM j c WHERE c.group_id = a.group_id AND c.full_date = a.full_date - INTERVAL 12 MONTH) * 100 AS BIGINT)) * 10000)) * 2 + abs(CAST((SELECT max(c.index_value) FROM j c WHERE c.group_id = a.group_id AND c.full_date = a.full_date - INTERVAL 12 MONTH) * 100 AS BIGINT))) // (abs(CAST((SELECT max(c.index_value) FROM j c WHERE c.group_id = a.group_id AND c.full_date = a.full_date - INTERVAL 12 MONTH) * 100 AS BIGINT)) * 2))) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(6,2)) END) AS yoy_change
FROM j a
