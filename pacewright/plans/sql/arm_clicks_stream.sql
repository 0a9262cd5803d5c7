-- Sends and clicks per template and hour.
SELECT strftime(sent_at, '%Y%m%d%H0000') AS hour_ts, template_id, count(*) AS n_impressions,
       count(*) FILTER (is_clicked = 1) AS n_clicks, n_clicks / n_impressions AS click_rate
FROM feedback
WHERE template_id IS NOT NULL AND sent_at IS NOT NULL
GROUP BY hour_ts, template_id
