-- Each user's eligible offer of highest priority, and how many were eligible.
-- uses: best_arm
WITH prices AS (
    SELECT job_id, iscons, max(theta) AS theta, max(dual) AS dual FROM knapsack_state
    WHERE ts = (SELECT max(ts) FROM knapsack_state WHERE ts < '20241103110000')
    GROUP BY ALL
)
SELECT user_id, candidate_id, job_id, iscons, template_id, score * dual AS priority,
       count(*) OVER (PARTITION BY user_id) AS n_eligible
FROM best_arm JOIN prices USING (job_id, iscons)
WHERE user_id IS NOT NULL AND score > 0 AND theta > 0 AND dual IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY priority DESC, candidate_id) = 1
