-- Each key and slot's largest accepted count.
SELECT job_id, iscons, ds, hh, mm, consumed_uv_num, reported_at
FROM consumption
WHERE job_id IS NOT NULL AND iscons IS NOT NULL AND consumed_uv_num >= 0
QUALIFY row_number() OVER (
    PARTITION BY job_id, iscons, ds, hh, mm ORDER BY consumed_uv_num DESC, reported_at NULLS LAST
) = 1
