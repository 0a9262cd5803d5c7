-- Faults in each campaign's daily curve.
WITH days AS (
    SELECT job_id, ds, count(*) AS n_rows, count(*) FILTER (mm NOT IN (0, 15, 30, 45)) AS n_off_grid
    FROM delivery_plan WHERE job_id IS NOT NULL
    GROUP BY ALL
), slots AS (
    SELECT job_id, ds, hh * 60 + mm AS slot, max(num) AS budget, max(target_num) AS target,
           count(DISTINCT num) > 1 OR count(DISTINCT target_num) > 1 AS conflict
    FROM delivery_plan WHERE mm IN (0, 15, 30, 45)
    GROUP BY ALL
), compared AS (
    SELECT *,
           target < lag(target) OVER (PARTITION BY job_id, ds, target IS NULL ORDER BY slot) AS fell
    FROM slots
)
SELECT job_id, ds, n_rows, n_off_grid, count(slot) AS n_slots,
       count(slot) FILTER (conflict) AS n_conflicts, count(slot) - count(target) AS n_null_targets,
       count(slot) FILTER (fell) AS n_falls, count(slot) FILTER (target > budget) AS n_over_budget,
       count(slot) FILTER (slot = 23 * 60 + 45) > 0 AS has_last_slot
FROM days LEFT JOIN compared USING (job_id, ds)
GROUP BY ALL
