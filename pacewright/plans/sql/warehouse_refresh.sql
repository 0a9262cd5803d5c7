-- The three state tables with one tick of each replaced, and without what has expired.
-- uses: pid_update, knapsack_update, linucb_update, stored_models
WITH prices (state_table, ts, job_id, iscons, shortfall, dual) AS (
    SELECT 'pid_state', ts, job_id, iscons, p_t, dual
    FROM (FROM pid_state WHERE ts <> '20241103110000' UNION ALL BY NAME FROM pid_update)
    UNION ALL
    SELECT 'knapsack_state', ts, job_id, iscons, need_sent_cnt, dual
    FROM (FROM knapsack_state WHERE ts <> '20241103110000' UNION ALL BY NAME FROM knapsack_update)
), models (ts, template_id, a00, theta) AS (
    SELECT ts, template_id, a[1], theta FROM stored_models WHERE ts <> '20241102210000'
    UNION ALL
    SELECT ts, template_id, a00, [theta0, theta1, theta2] FROM linucb_update
)
SELECT state_table, ts, concat(job_id, ':', iscons) AS state_key, count(*) AS n_rows,
       max(shortfall) AS shortfall, max(dual) AS dual
FROM prices
WHERE ts >= '20241027110000'
GROUP BY ALL
UNION ALL BY NAME
SELECT 'linucb_state' AS state_table, ts, template_id AS state_key, 1::BIGINT AS n_rows, a00,
       theta[1] AS theta0, theta[2] AS theta1, theta[3] AS theta2
FROM models
WHERE ts >= '20241020110000'
