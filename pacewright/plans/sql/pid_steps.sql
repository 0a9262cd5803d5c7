-- One step of the live PID controller from the stored state, at two separate ticks.
-- uses: tick_calendar, reported_counts
WITH due AS (
    SELECT ts, day_start, job_id, 10::BIGINT AS iscons, ceil(max(num) / 100) AS budget,
           ceil(max(target_num) / 100)::BIGINT AS target
    FROM tick_calendar
    JOIN delivery_plan ON ds = plan_day AND hh = hour(wall) AND mm = minute(wall)
    WHERE ts IN ('20241103110000', '20241103150000') AND job_id IS NOT NULL
    GROUP BY ALL
), earlier AS (
    SELECT t.ts, job_id, iscons, max(dual) AS last_dual, max(p_t) AS last_p_t
    FROM (SELECT DISTINCT ts FROM due) t
    JOIN pid_state s ON s.ts = (SELECT max(o.ts) FROM pid_state o WHERE o.ts < t.ts)
    GROUP BY ALL
)
SELECT ts, job_id, iscons, target - coalesce(consumed, 0) AS p_t,
       if(day_start, 0, p_t - coalesce(last_p_t, 0)) AS d_t,
       if(coalesce(consumed, 0) >= budget, 0,
          if(day_start, 0, coalesce(last_dual, 0)) + 1e-6 * p_t + 1e-6 * d_t) AS dual
FROM due
LEFT JOIN reported_counts USING (ts, job_id, iscons)
LEFT JOIN earlier USING (ts, job_id, iscons)
