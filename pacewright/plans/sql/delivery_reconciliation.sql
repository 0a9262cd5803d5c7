-- Reported against logged reach per key and business day.
-- uses: stamped_reports, reach_stream
WITH counts AS (
    SELECT strftime(timezone('America/Los_Angeles', timezone('UTC', slot - INTERVAL 8 HOUR)),
                    '%Y%m%d') AS business_day,
           job_id, iscons, max(consumed_uv_num) AS highest
    FROM stamped_reports
    WHERE job_id IS NOT NULL AND iscons IS NOT NULL AND consumed_uv_num >= 0
    GROUP BY ALL
)
SELECT business_day, job_id, iscons, coalesce(highest, 0) AS reported,
       coalesce(n_users, 0) AS logged, reported - logged AS surplus,
       reported / nullif(logged, 0) AS ratio
FROM counts FULL JOIN reach_stream USING (business_day, job_id, iscons)
