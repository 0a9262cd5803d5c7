-- The models after all waiting batches, with the feedback mark.
-- uses: model_runs
SELECT * EXCLUDE (scenario, ts),
       greatest((SELECT max(f.ts) FROM feedback f WHERE f.ts <= r.ts),
                (SELECT max(s.ts) FROM linucb_state s WHERE s.ts < r.ts)) AS feedback_ts,
       ts
FROM model_runs r
WHERE scenario = 'catch_up'
