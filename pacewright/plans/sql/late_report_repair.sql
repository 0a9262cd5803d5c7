-- The PID values that late reports change.
-- uses: pid_runs
SELECT ts, job_id, iscons, o.dual AS old_dual, n.dual AS new_dual,
       o.p_t AS old_p_t, n.p_t AS new_p_t
FROM pid_runs o JOIN pid_runs n USING (ts, job_id, iscons)
WHERE o.scenario = 'on_time' AND n.scenario = 'full'
  AND (o.p_t IS DISTINCT FROM n.p_t OR abs(o.dual - n.dual) > 1e-7
       OR (o.dual IS NULL) <> (n.dual IS NULL))
