-- Level, movement and agreement of the two controllers' prices.
-- uses: pid_backfill, knapsack_backfill, tick_calendar
WITH steps AS (
    SELECT business_day, job_id, iscons, p.dual AS pid, k.dual AS knapsack,
           p.dual - lag(p.dual) OVER day AS dp, k.dual - lag(k.dual) OVER day AS dk
    FROM pid_backfill p
    JOIN knapsack_backfill k USING (ts, job_id, iscons)
    JOIN tick_calendar USING (ts)
    WHERE p.dual IS NOT NULL AND k.dual IS NOT NULL
    WINDOW day AS (PARTITION BY business_day, job_id, iscons ORDER BY ts)
)
SELECT business_day, job_id, iscons, count(*) AS n_ticks, avg(pid) AS pid_mean,
       avg(knapsack) AS knapsack_mean, coalesce(sum(abs(dp)), 0) AS pid_movement,
       coalesce(sum(abs(dk)), 0) AS knapsack_movement,
       count(*) FILTER (least(dp, dk) > 1e-7 OR least(-dp, -dk) > 1e-7) AS n_same,
       count(*) FILTER (least(dp, -dk) > 1e-7 OR least(-dp, dk) > 1e-7) AS n_opposite
FROM steps
GROUP BY ALL
