-- The models of every catalog version after the stored state.
-- uses: model_runs
SELECT ts, * EXCLUDE (scenario, ts) FROM model_runs WHERE scenario = 'backfill'
