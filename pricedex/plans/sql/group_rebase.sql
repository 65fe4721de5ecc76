-- Index values with the group's index of December 2019 as 100, rounded half away from zero from whole hundredths.
WITH dated AS (
    SELECT f.record_id, d.full_date, f.group_id, f.index_value, CAST(f.index_value * 100 AS HUGEINT) AS v
    FROM cpi_facts f JOIN cpi_months d ON f.date_id = d.date_id
), base AS (
    SELECT group_id, v AS b FROM dated WHERE full_date = DATE '2019-12-01'
    QUALIFY row_number() OVER (PARTITION BY group_id ORDER BY record_id) = 1
), rebased AS (
    SELECT dated.*, CASE WHEN b <> 0 THEN sign(v) * sign(b) * ((2 * abs(v) * 10000 + abs(b)) // (2 * abs(b))) END AS r
    FROM dated LEFT JOIN base ON dated.group_id = base.group_id
)
SELECT record_id, full_date, group_id, index_value,
       CASE WHEN abs(r) <= 9999999999 THEN CAST(CAST(r AS DECIMAL(18,0)) * 0.01 AS DECIMAL(10,2)) END AS rebased_index
FROM rebased
