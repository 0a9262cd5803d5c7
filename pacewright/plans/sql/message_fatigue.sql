-- Click rate by the number of messages that the user had earlier in the business day.
WITH messages AS (
    SELECT is_clicked, rank() OVER (
        PARTITION BY user_id, timezone('America/Los_Angeles', instant)::DATE
        ORDER BY sent_at
    ) - 1 AS n_earlier
    FROM (SELECT *, timezone('UTC', sent_at - INTERVAL 8 HOUR) AS instant FROM feedback)
    WHERE user_id IS NOT NULL AND sent_at IS NOT NULL
)
SELECT n_earlier, count(*) AS n_impressions, count(*) FILTER (is_clicked = 1) AS n_clicks,
       n_clicks / n_impressions AS click_rate
FROM messages
GROUP BY n_earlier
