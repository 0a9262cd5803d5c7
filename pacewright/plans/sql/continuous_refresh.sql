-- The three histories that the streams leave, as one list.
-- uses: pid_stream, knapsack_stream, linucb_backfill
SELECT 'pid_state' AS state_table, ts, concat(job_id, ':', iscons) AS state_key,
       p_t AS shortfall, dual
FROM pid_stream
UNION ALL
SELECT 'knapsack_state', ts, concat(job_id, ':', iscons), need_sent_cnt, dual FROM knapsack_stream
UNION ALL BY NAME
SELECT 'linucb_state' AS state_table, ts, template_id AS state_key, a00, theta0, theta1, theta2
FROM linucb_backfill
