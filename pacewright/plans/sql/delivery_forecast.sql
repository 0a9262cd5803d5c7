-- The rest of a business day at the pace last reported, for every planned key.
-- uses: pacing_errors
WITH today AS (
    SELECT *, ts <= '20241103110000' AS past FROM pacing_errors WHERE business_day = '20241102'
), keys AS (
    SELECT job_id, iscons, max(ts) FILTER (past AND reported) AS reported_ts,
           max(target) FILTER (past) AS due, min(ts) FILTER (past AND exhausted) AS spent_ts,
           last(budget ORDER BY ts) FILTER (budget IS NOT NULL) AS budget
    FROM today GROUP BY job_id, iscons
), standing AS (
    SELECT k.*, coalesce(r.used, 0) AS sent, if(r.target > 0, r.target, due) AS owed
    FROM keys k
    LEFT JOIN today r ON (r.job_id, r.iscons, r.ts) = (k.job_id, k.iscons, k.reported_ts)
), ahead AS (
    SELECT job_id, iscons,
           last(greatest(if(owed > 0, sent::DOUBLE * target / owed, target), sent) ORDER BY ts)
               FILTER (target IS NOT NULL) AS projected,
           min(ts) FILTER (sent >= t.budget OR if(owed > 0,
               sent::HUGEINT * target >= t.budget::HUGEINT * owed, target >= t.budget)) AS reached_ts
    FROM standing JOIN today t USING (job_id, iscons)
    WHERE NOT past
    GROUP BY job_id, iscons
)
SELECT job_id, iscons, reported_ts, sent AS used, if(owed > 0, sent / owed, 1) AS pace, budget,
       coalesce(projected, sent) AS projected, coalesce(spent_ts, reached_ts) AS runs_out_ts
FROM standing LEFT JOIN ahead USING (job_id, iscons)
