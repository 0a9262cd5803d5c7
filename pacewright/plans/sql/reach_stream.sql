-- Distinct users and clickers per key and business day.
-- uses: addressed_messages
SELECT business_day, job_id, iscons, count(DISTINCT user_id) AS n_users,
       count(DISTINCT user_id) FILTER (is_clicked = 1) AS n_clickers
FROM addressed_messages
WHERE iscons IS NOT NULL
GROUP BY ALL
