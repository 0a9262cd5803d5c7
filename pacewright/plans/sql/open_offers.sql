-- The offers that compete for what each key still has to send.
-- uses: best_arm, knapsack_update
SELECT user_id, candidate_id, job_id, iscons, template_id, score, need_sent_cnt AS capacity
FROM best_arm JOIN knapsack_update USING (job_id, iscons)
WHERE user_id IS NOT NULL AND score > 0 AND need_sent_cnt > 0 AND theta > 0
