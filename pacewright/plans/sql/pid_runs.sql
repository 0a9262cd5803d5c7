-- The PID controller tick by tick: from nothing, from nothing without late reports, and restarted.
-- uses: pacing_errors, buckets, tick_calendar, reported_counts
WITH RECURSIVE scenarios AS (
    SELECT unnest(['full', 'on_time', 'restart']) AS scenario, e.*, day_start, consumed_on_time,
           pid_p, pid_d, dual_tmp
    FROM pacing_errors e
    JOIN tick_calendar USING (ts)
    JOIN buckets USING (iscons)
    LEFT JOIN reported_counts USING (ts, job_id, iscons)
), due AS (
    SELECT *, dense_rank() OVER (PARTITION BY scenario ORDER BY ts) AS run,
           if(scenario = 'on_time', coalesce(consumed_on_time, 0), used) AS known,
           target - known AS gap
    FROM scenarios
    WHERE scenario <> 'restart' OR ts >= '20241103110000'
), state AS (
    SELECT scenario, 0::BIGINT AS run, ts, job_id, iscons, max(dual) AS dual, max(p_t) AS p_t,
           max(d_t) AS d_t
    FROM (SELECT DISTINCT scenario FROM due)
    LEFT JOIN (
        SELECT 'restart' AS scenario, * FROM pid_state
        WHERE ts = (SELECT max(ts) FROM pid_state WHERE ts < '20241103110000')
    ) USING (scenario)
    GROUP BY ALL
    UNION ALL
    SELECT d.scenario, d.run, d.ts, d.job_id, d.iscons,
           CASE WHEN known >= budget THEN 0
                WHEN day_start THEN dual_tmp + pid_p * gap
                ELSE coalesce(s.dual, dual_tmp) + pid_p * gap + pid_d * (gap - coalesce(s.p_t, 0))
           END,
           gap, if(day_start, 0, gap - coalesce(s.p_t, 0))
    FROM (SELECT DISTINCT run + 1 AS run FROM state) next
    JOIN due d USING (run)
    LEFT JOIN state s ON s.scenario = d.scenario AND s.job_id = d.job_id AND s.iscons = d.iscons
)
SELECT * EXCLUDE (run) FROM state WHERE run > 0
