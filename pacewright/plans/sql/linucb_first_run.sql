-- The models of a new installation.
-- uses: model_runs
SELECT * EXCLUDE (scenario) FROM model_runs WHERE scenario = 'first'
