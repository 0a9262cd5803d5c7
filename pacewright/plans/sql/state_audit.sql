-- Faults in each stored controller snapshot.
WITH keys AS (
    SELECT state_table, ts, job_id, iscons, count(*) AS n, count(DISTINCT dual) AS n_duals,
           count(DISTINCT whole) AS n_versions
    FROM (
        SELECT 'pid_state' AS state_table, ts, job_id, iscons, dual, p::VARCHAR AS whole
        FROM pid_state p
        UNION ALL SELECT 'knapsack_state', ts, job_id, iscons, dual, k::VARCHAR
        FROM knapsack_state k
    )
    GROUP BY ALL
), snapshots AS (
    SELECT state_table, ts, sum(n)::BIGINT AS n_rows, count(job_id) AS n_keys,
           count(job_id) FILTER (n_versions > 1) AS n_conflicts,
           count(job_id) FILTER (n_duals = 0) AS n_unpriced
    FROM keys
    GROUP BY ALL
)
SELECT *, 2 * n_keys < lag(n_keys, 1, 0) OVER (PARTITION BY state_table ORDER BY ts) AS broken
FROM snapshots
