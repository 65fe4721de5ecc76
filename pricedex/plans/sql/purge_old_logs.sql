-- The load log left after removing rows completed before 2026-07-01 that no fact refers to.
SELECT l.* FROM cpi_load_log l
WHERE NOT (l.completed_at < TIMESTAMP '2026-07-01 00:00:00'
           AND NOT EXISTS (SELECT 1 FROM cpi_facts f WHERE f.batch_id = l.log_id))
   OR l.completed_at IS NULL
