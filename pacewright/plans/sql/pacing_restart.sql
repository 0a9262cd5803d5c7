-- Both controllers from the tick at which they broke off.
-- uses: pid_runs, knapsack_runs
SELECT 'pid' AS controller, ts, job_id, iscons, p_t AS shortfall, dual
FROM pid_runs WHERE scenario = 'restart'
UNION ALL
SELECT 'knapsack', ts, job_id, iscons, need_sent_cnt, dual
FROM knapsack_runs WHERE since = '20241103110000'
