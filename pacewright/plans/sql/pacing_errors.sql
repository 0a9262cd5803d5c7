-- Planned against actual delivery at every tick.
-- uses: tick_calendar, bucket_targets, reported_counts
SELECT t.ts, p.job_id, p.iscons, business_day, target, budget, coalesce(consumed, 0) AS used,
       target - used AS shortfall, consumed IS NOT NULL AS reported,
       coalesce(used >= budget, false) AS exhausted
FROM tick_calendar t
JOIN bucket_targets p ON p.ds = plan_day AND p.hh = hour(wall) AND p.mm = minute(wall)
LEFT JOIN reported_counts r ON r.ts = t.ts AND r.job_id = p.job_id AND r.iscons = p.iscons
