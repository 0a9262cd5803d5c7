-- The knapsack controller's whole history.
-- uses: knapsack_runs
SELECT * EXCLUDE (since) FROM knapsack_runs WHERE since = ''
