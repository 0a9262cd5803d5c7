-- The PID snapshot of one tick.
-- uses: pid_steps
SELECT job_id, iscons, dual, p_t, d_t, ts FROM pid_steps WHERE ts = '20241103110000'
