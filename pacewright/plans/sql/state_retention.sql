-- Every stored snapshot, and whether it is within its retention period.
SELECT state_table, ts, count(*) AS n_rows,
       strptime(ts, '%Y%m%d%H%M%S') + to_days(days) >= TIMESTAMP '2024-11-03 11:00:00' AS kept
FROM (
    SELECT 'pid_state' AS state_table, 7 AS days, ts FROM pid_state
    UNION ALL SELECT 'knapsack_state', 7, ts FROM knapsack_state
    UNION ALL SELECT 'linucb_state', 14, ts FROM linucb_state
)
GROUP BY ALL
