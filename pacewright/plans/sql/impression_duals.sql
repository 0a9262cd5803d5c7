-- The mean PID price in force when each key's messages were sent.
-- uses: pid_backfill
WITH sent AS (
    SELECT job_id, iscons, is_clicked, s.ts
    FROM feedback
    ASOF LEFT JOIN (SELECT DISTINCT ts, strptime(ts, '%Y%m%d%H%M%S') AS tick FROM pid_backfill) s
        ON sent_at >= tick
    WHERE job_id IS NOT NULL AND iscons IS NOT NULL AND sent_at IS NOT NULL
)
SELECT job_id, iscons, count(*) AS n_impressions, count(dual) AS n_priced,
       count(dual) FILTER (is_clicked = 1) AS n_priced_clicks, avg(dual) AS mean_dual,
       avg(dual) FILTER (is_clicked = 1) AS mean_click_dual
FROM sent LEFT JOIN pid_backfill USING (ts, job_id, iscons)
GROUP BY ALL
