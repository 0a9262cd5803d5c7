-- The first reported tick of each day at which a key's budget is spent.
-- uses: pacing_errors
SELECT business_day, job_id, iscons, ts, used, budget
FROM pacing_errors
WHERE reported AND exhausted
QUALIFY ts = min(ts) OVER (PARTITION BY business_day, job_id, iscons)
