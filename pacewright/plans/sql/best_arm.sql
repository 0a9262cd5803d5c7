-- Each candidate's highest-scoring arm.
-- uses: ucb_scores
SELECT candidate_id, user_id, job_id, iscons, template_id, score,
       count(*) OVER (PARTITION BY candidate_id) AS n_arms
FROM ucb_scores JOIN send_candidates USING (candidate_id)
QUALIFY row_number() OVER (PARTITION BY candidate_id ORDER BY score DESC, template_id) = 1
