-- The knapsack controller tick by tick: from nothing, and from the stored state at two ticks.
-- A run's name, since, is its first tick; one of them uses only the reports that were on time.
-- uses: tick_calendar, bucket_targets, reported_counts
WITH RECURSIVE slots AS (
    SELECT unnest(['', '20241103110000', '20241103110000 on time', '20241103150000']) AS since,
           t.ts, p.job_id, p.iscons, day_start, budget, target, k, consumed, consumed_on_time
    FROM tick_calendar t
    JOIN bucket_targets p ON p.ds = plan_day AND p.hh = 23 AND p.mm = 45
    JOIN (SELECT ds, count(DISTINCT job_id) AS k FROM delivery_plan GROUP BY ds) USING (ds)
    LEFT JOIN reported_counts r ON r.ts = t.ts AND r.job_id = p.job_id AND r.iscons = p.iscons
), due AS (
    SELECT *, coalesce(if(since LIKE '% on time', consumed_on_time, consumed), 0) AS used,
           used >= budget AS spent, target - used AS need,
           if(need > 0, sqrt(ln(k) / need), 0) AS rate,
           dense_rank() OVER (PARTITION BY since ORDER BY ts) AS run
    FROM slots
    WHERE ts >= left(since, 14)
), starts AS (
    SELECT since, (SELECT max(ts) FROM knapsack_state WHERE ts < left(since, 14)) AS ts
    FROM (SELECT DISTINCT since FROM due)
), state AS (
    SELECT since, 0::BIGINT AS run, ts, job_id, iscons, max(need_sent_cnt) AS need_sent_cnt,
           max(theta) AS theta, max(epsilon) AS epsilon
    FROM starts LEFT JOIN knapsack_state USING (ts)
    GROUP BY ALL
    UNION ALL
    SELECT d.since, d.run, d.ts, d.job_id, d.iscons, need,
           if(spent, 0, if(day_start, 1, coalesce(s.theta, 1)) / (1 + rate)), rate
    FROM (SELECT DISTINCT run + 1 AS run FROM state) next
    JOIN due d USING (run)
    LEFT JOIN state s ON s.since = d.since AND s.job_id = d.job_id AND s.iscons = d.iscons
)
SELECT * EXCLUDE (run), 1 / nullif(1 - theta, 0) AS dual FROM state WHERE run > 0
