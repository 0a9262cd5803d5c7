-- The click models run by run, for each way of running the update. A run takes the feedback in
-- (since, ts] and starts from the run before, or at first from the stored snapshot start_ts.
-- uses: listed_arms, stored_models, arm_statistics
WITH RECURSIVE singles AS (
    SELECT scenario, tick,
           (SELECT max(ts) FROM linucb_state WHERE ts < tick AND scenario <> 'first') AS start_ts,
           (SELECT list(DISTINCT ts ORDER BY ts)[-2] FROM feedback WHERE ts <= tick) AS runner_up
    FROM (VALUES ('update', '20241102210000'), ('refresh', '20241103150000'),
                 ('first', '20241105210000'), ('catch_up', '20241105210000')) t(scenario, tick)
), schedule AS (
    SELECT scenario, 1::BIGINT AS run, tick AS ts, start_ts,
           coalesce(if(scenario IN ('update', 'refresh'), runner_up, start_ts), '') AS since
    FROM singles
    UNION ALL
    SELECT 'backfill', row_number() OVER (ORDER BY ts), ts, start_ts,
           coalesce(lag(ts) OVER (ORDER BY ts), start_ts, '')
    FROM (SELECT DISTINCT ts, (SELECT max(ts) FROM linucb_state) AS start_ts FROM template_catalog)
    WHERE ts > coalesce(start_ts, '')
), keys AS (
    SELECT scenario, run, ts, since, template_id FROM schedule JOIN listed_arms USING (ts)
    UNION
    SELECT scenario, run, ts, since, 'ALL' FROM schedule
), due AS (
    SELECT scenario, run, k.ts, k.template_id,
           [sum(n_impressions), sum(a01), sum(a02), sum(a11), sum(a12), sum(a22),
            sum(n_clicks), sum(b1), sum(b2)]::DOUBLE[] AS added
    FROM keys k
    LEFT JOIN arm_statistics f ON f.template_id = k.template_id AND f.ts > since AND f.ts <= k.ts
    GROUP BY ALL
), state AS (
    SELECT scenario, 0::BIGINT AS run, m.ts, template_id,
           list_select(a, [1, 2, 3, 5, 6, 9]) || b AS s, NULL::DOUBLE[] AS inv, theta
    FROM schedule LEFT JOIN stored_models m ON m.ts = start_ts
    WHERE run = 1
    UNION ALL
    SELECT scenario, run, ts, template_id, s, inv,
           [list_dot_product(list_select(inv, picks), s[7:9])
            FOR picks IN [[1, 2, 3], [2, 4, 5], [3, 5, 6]] IF det <> 0]
    FROM (
        SELECT d.scenario, d.run, d.ts, d.template_id,
               if(own.s[1] IS NOT NULL AND own.s[1:6] <> [1, 0, 0, 1, 0, 1], own.s,
                  [1, 0, 0, 1, 0, 1]::DOUBLE[] || coalesce(pooled.theta, [0, 0, 0])) AS start,
               [start[i] + coalesce(added[i], 0) FOR i IN range(1, 10)] AS t,
               [t[4] * t[6] - t[5] * t[5], t[3] * t[5] - t[2] * t[6], t[2] * t[5] - t[3] * t[4],
                t[1] * t[6] - t[3] * t[3], t[2] * t[3] - t[1] * t[5],
                t[1] * t[4] - t[2] * t[2]] AS c,
               list_dot_product(t[1:3], c[1:3]) AS det,
               [entry / nullif(det, 0) FOR entry IN c] AS inv, t AS s
        FROM (SELECT DISTINCT run + 1 AS run FROM state) next
        JOIN due d USING (run)
        LEFT JOIN state own ON own.scenario = d.scenario AND own.template_id = d.template_id
        LEFT JOIN state pooled ON pooled.scenario = d.scenario AND pooled.template_id = 'ALL'
    )
)
SELECT scenario, template_id,
       s[1] AS a00, s[2] AS a01, s[3] AS a02, s[4] AS a11, s[5] AS a12, s[6] AS a22,
       inv[1] AS inv00, inv[2] AS inv01, inv[3] AS inv02, inv[4] AS inv11, inv[5] AS inv12,
       inv[6] AS inv22, s[7] AS b0, s[8] AS b1, s[9] AS b2,
       theta[1] AS theta0, theta[2] AS theta1, theta[3] AS theta2, ts
FROM state
WHERE run > 0
