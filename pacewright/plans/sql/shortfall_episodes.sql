-- Unbroken runs of lagging ticks.
-- uses: pacing_errors, tick_calendar
WITH lagging AS (
    SELECT e.*, tick - lag(tick) OVER (PARTITION BY job_id, iscons, e.business_day ORDER BY ts)
               IS DISTINCT FROM INTERVAL 15 MINUTE AS opens
    FROM pacing_errors e JOIN tick_calendar USING (ts)
    WHERE shortfall > 0 AND NOT exhausted
), episodes AS (
    SELECT *, max(if(opens, ts, NULL)) OVER (PARTITION BY job_id, iscons ORDER BY ts) AS start_ts
    FROM lagging
)
SELECT job_id, iscons, start_ts, max(ts) AS end_ts, count(*) AS n_ticks,
       max(shortfall) AS max_shortfall, first(ts ORDER BY shortfall DESC, ts) AS peak_ts
FROM episodes
GROUP BY ALL
