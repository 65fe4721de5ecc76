-- Mean stored month-over-month change per group and calendar month (exact, rounded half away from zero).
SELECT g.group_id, any_value(g.group_name) AS group_name, d.month_num,
       CASE WHEN count(f.mom_change) > 0 THEN CAST(CAST(CASE WHEN sum(CAST(f.mom_change * 100 AS BIGINT)) >= 0 THEN (2 * sum(CAST(f.mom_change * 100 AS BIGINT)) + count(f.mom_change)) // (2 * count(f.mom_change)) ELSE -((2 * (-sum(CAST(f.mom_change * 100 AS BIGINT))) + count(f.mom_change)) // (2 * count(f.mom_change))) END AS DECIMAL(18,0)) * 0.01 AS DECIMAL(6,2)) END AS mean_mom,
       count(f.mom_change) AS n_values
FROM cpi_facts f JOIN cpi_months d ON f.date_id = d.date_id JOIN cpi_groups g ON f.group_id = g.group_id
GROUP BY g.group_id, d.month_num
