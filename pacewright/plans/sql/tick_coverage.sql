-- The input that each tick finds.
-- uses: tick_calendar, reported_counts, stamped_reports
SELECT ts, strftime(wall, '%Y%m%d%H%M%S') AS local_time, plan_day, day_start,
       (SELECT count(DISTINCT job_id) FROM delivery_plan WHERE ds = plan_day) AS n_day_jobs,
       (SELECT count(DISTINCT job_id) FROM delivery_plan
        WHERE ds = plan_day AND hh = hour(wall) AND mm = minute(wall)) AS n_slot_jobs,
       (SELECT count(consumed) FROM reported_counts r
        WHERE r.ts = t.ts AND job_id IS NOT NULL AND iscons IS NOT NULL) AS n_reporting
FROM tick_calendar t
WHERE ts >= (SELECT min(ts) FROM stamped_reports WHERE mm % 15 = 0)
  AND ts <= (SELECT max(ts) FROM stamped_reports WHERE mm % 15 = 0)
