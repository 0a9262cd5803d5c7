-- Each plan slot's target and budget per bucket.
-- uses: buckets
SELECT job_id, ds, hh, mm, iscons,
       ceil(max(target_num) / share)::BIGINT AS target, ceil(max(num) / share)::BIGINT AS budget,
       pid_p, pid_d, dual_tmp
FROM (SELECT *, unnest((SELECT list(buckets) FROM buckets), recursive := true) FROM delivery_plan)
WHERE job_id IS NOT NULL
GROUP BY job_id, ds, hh, mm, iscons, share, pid_p, pid_d, dual_tmp
