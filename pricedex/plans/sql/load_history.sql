-- Each load run with its duration and the running total of inserted rows.
SELECT log_id, status, load_type, rows_inserted, started_at, completed_at,
       CAST(floor((epoch_us(completed_at) - epoch_us(started_at)) / 1000000.0) AS BIGINT) AS duration_seconds,
       sum(coalesce(rows_inserted, 0)) OVER (ORDER BY started_at NULLS LAST, log_id ROWS UNBOUNDED PRECEDING) AS running_rows
FROM cpi_load_log
