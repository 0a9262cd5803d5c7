-- Both controllers' prices in force.
WITH pid AS (
    SELECT job_id, iscons, max(dual) AS pid_dual, ts AS pid_ts FROM pid_state
    WHERE job_id IS NOT NULL AND ts = (SELECT max(ts) FROM pid_state WHERE ts < '20241103110000')
    GROUP BY ALL
), knapsack AS (
    SELECT job_id, iscons, max(dual) AS knapsack_dual, ts AS knapsack_ts FROM knapsack_state
    WHERE job_id IS NOT NULL
      AND ts = (SELECT max(ts) FROM knapsack_state WHERE ts < '20241103110000')
    GROUP BY ALL
)
SELECT job_id, iscons, pid_dual, knapsack_dual, pid_ts, knapsack_ts
FROM pid FULL JOIN knapsack USING (job_id, iscons)
