-- What a refresh of the three state tables writes, against the snapshots before it.
-- uses: pid_steps, knapsack_runs, model_runs
WITH written AS (
    SELECT 'pid_state' AS state_table, job_id || '/' || iscons AS id, dual AS amount
    FROM pid_steps WHERE ts = '20241103150000'
    UNION ALL
    SELECT 'knapsack_state', job_id || '/' || iscons, dual
    FROM knapsack_runs WHERE since = '20241103150000' AND ts = since
    UNION ALL
    SELECT 'linucb_state', template_id, theta0 FROM model_runs WHERE scenario = 'refresh'
), earlier AS (
    SELECT * FROM (
        SELECT 'pid_state' AS state_table, ts, job_id || '/' || iscons AS id FROM pid_state
        UNION SELECT 'knapsack_state', ts, job_id || '/' || iscons FROM knapsack_state
        UNION SELECT 'linucb_state', ts, template_id FROM linucb_state
    )
    WHERE ts < '20241103150000'
    QUALIFY ts = max(ts) OVER (PARTITION BY state_table)
)
SELECT state_table, '20241103150000' AS ts, max(e.ts) AS previous_ts, count(w.id) AS n_rows,
       count(w.id) FILTER (e.id IS NULL) AS n_new, count(e.id) FILTER (w.id IS NULL) AS n_dropped,
       coalesce(sum(amount), 0) AS total
FROM written w
FULL JOIN earlier e USING (state_table, id)
RIGHT JOIN (VALUES ('pid_state'), ('knapsack_state'), ('linucb_state')) t(state_table)
    USING (state_table)
GROUP BY state_table
