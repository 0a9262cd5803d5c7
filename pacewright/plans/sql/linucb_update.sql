-- The models after the newest batch.
-- uses: model_runs
SELECT * EXCLUDE (scenario) FROM model_runs WHERE scenario = 'update'
