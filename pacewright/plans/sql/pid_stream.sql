-- The PID history as far as reports have come.
-- uses: pid_backfill, stamped_reports
SELECT * FROM pid_backfill WHERE ts <= (SELECT max(ts) FROM stamped_reports WHERE mm % 15 = 0)
