-- Each key's delivery per business day.
-- uses: pacing_errors
WITH days AS (
    SELECT business_day, job_id, iscons, count(*) AS n_ticks, arg_max(budget, ts) AS budget,
           max(used) AS delivered, min(ts) FILTER (exhausted) AS exhausted_ts,
           avg(abs(shortfall)) FILTER (reported) AS mean_abs_shortfall
    FROM pacing_errors
    GROUP BY ALL
)
SELECT business_day, job_id, iscons, n_ticks, budget, delivered,
       if(budget > 0, delivered / budget, NULL) AS fill_rate,
       if(delivered < budget, 0, delivered - budget) AS overshoot, exhausted_ts, mean_abs_shortfall
FROM days
