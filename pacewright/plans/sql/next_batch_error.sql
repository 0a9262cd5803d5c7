-- Each batch's squared error under the snapshot before it, message by message.
-- uses: stored_models, linucb_backfill, valid_feedback
WITH history AS (
    SELECT ts, template_id, theta FROM stored_models WHERE ts = (SELECT max(ts) FROM linucb_state)
    UNION ALL
    SELECT ts, template_id, [theta0, theta1, theta2] FROM linucb_backfill
), predicted AS (
    SELECT f.ts, s.ts AS model_ts, r,
           coalesce(list_dot_product(pooled.theta, [1, f1, f2]), 0) AS by_pooled,
           coalesce(list_dot_product(own.theta, [1, f1, f2]), by_pooled) AS by_arm
    FROM valid_feedback f
    ASOF JOIN (SELECT DISTINCT ts FROM history) s ON f.ts > s.ts
    LEFT JOIN history own ON own.ts = s.ts AND own.template_id = f.template_id
    LEFT JOIN history pooled ON pooled.ts = s.ts AND pooled.template_id = 'ALL'
)
SELECT ts, model_ts, count(*) AS n_rows, avg(r) AS click_rate, avg((r - by_arm) ** 2) AS arm_mse,
       avg((r - by_pooled) ** 2) AS pooled_mse
FROM predicted
GROUP BY ALL
