-- The knapsack history as far as reports have come.
-- uses: knapsack_backfill, stamped_reports
SELECT * FROM knapsack_backfill WHERE ts <= (SELECT max(ts) FROM stamped_reports WHERE mm % 15 = 0)
