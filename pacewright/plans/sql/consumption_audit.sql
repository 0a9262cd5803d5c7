-- Gaps, restatements and falls in each counter's business day.
-- uses: stamped_reports, tick_calendar, buckets
WITH slots AS (
    SELECT business_day, plan_day, job_id, iscons, tick, max(consumed_uv_num) AS used,
           count(DISTINCT consumed_uv_num) > 1 AS restated
    FROM stamped_reports JOIN tick_calendar USING (ts)
    WHERE job_id IS NOT NULL AND iscons IS NOT NULL AND consumed_uv_num IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT *,
           used < lag(used) OVER (PARTITION BY business_day, job_id, iscons ORDER BY tick) AS fell,
           EXISTS (FROM delivery_plan p WHERE p.job_id = slots.job_id AND ds = plan_day) AS planned,
           iscons IN (SELECT iscons FROM buckets) AS configured
    FROM slots
)
SELECT business_day, job_id, iscons, count(*) AS n_slots,
       date_diff('minute', min(tick), max(tick)) // 15 + 1 - count(*) AS n_missing,
       count(*) FILTER (restated) AS n_restated, count(*) FILTER (fell) AS n_falls,
       planned, configured
FROM compared
GROUP BY ALL
