-- Each bucket against the rest of its campaign.
WITH own AS (
    SELECT job_id, iscons, count(*) AS n, count(*) FILTER (is_clicked = 1) AS clicks
    FROM feedback WHERE job_id IS NOT NULL AND iscons IS NOT NULL
    GROUP BY ALL
), campaign AS (
    SELECT job_id, sum(n)::BIGINT AS all_n, sum(clicks) AS all_clicks, all_clicks / all_n AS p
    FROM own GROUP BY job_id
)
SELECT job_id, iscons, n AS n_impressions, all_n - n AS n_rest, clicks / n AS click_rate,
       (all_clicks - clicks) / nullif(n_rest, 0) AS rest_rate,
       click_rate / nullif(rest_rate, 0) AS lift,
       if(n_rest > 0 AND p > 0 AND p < 1,
          (click_rate - rest_rate) / sqrt(p * (1 - p) * (1 / n + 1 / n_rest)), NULL) AS z
FROM own JOIN campaign USING (job_id)
