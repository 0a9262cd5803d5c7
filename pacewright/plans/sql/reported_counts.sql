-- Each key's count per slot, from all reports and from the on-time ones alone.
-- uses: stamped_reports
SELECT ts, job_id, iscons, max(consumed_uv_num) AS consumed,
       max(consumed_uv_num) FILTER (reported_at IS NULL OR reported_at <= slot + INTERVAL 15 MINUTE)
           AS consumed_on_time
FROM stamped_reports
GROUP BY ALL
