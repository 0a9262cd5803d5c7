-- The knapsack snapshot of one tick.
-- uses: knapsack_runs
SELECT job_id, iscons, need_sent_cnt, theta, epsilon, dual, ts
FROM knapsack_runs
WHERE since = '20241103110000' AND ts = since
