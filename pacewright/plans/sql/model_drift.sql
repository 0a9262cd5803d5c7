-- Changes between successive stored snapshots.
-- uses: stored_models
WITH steps AS (
    SELECT ts, lag(ts) OVER (ORDER BY ts) AS previous_ts
    FROM (SELECT DISTINCT ts FROM linucb_state)
    QUALIFY previous_ts IS NOT NULL
), newer AS (
    SELECT * FROM steps JOIN stored_models USING (ts)
), older AS (
    SELECT s.*, m.* EXCLUDE (ts) FROM steps s JOIN stored_models m ON m.ts = previous_ts
)
SELECT ts, template_id, previous_ts,
       CASE WHEN o.a IS NULL THEN 'added' WHEN n.a IS NULL THEN 'dropped'
            WHEN n.a[1] < o.a[1] THEN 'restarted' ELSE 'kept'
       END AS status,
       n.a[1] - o.a[1] AS new_impressions, list_distance(n.theta, o.theta) AS theta_shift
FROM newer n FULL JOIN older o USING (ts, template_id, previous_ts)
