-- The PID controller's whole history.
-- uses: pid_runs
SELECT * EXCLUDE (scenario) FROM pid_runs WHERE scenario = 'full'
