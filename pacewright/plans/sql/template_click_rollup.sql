-- Sends, clicks and users at four levels.
WITH levels AS (
    SELECT user_id, is_clicked, unnest(['arm', 'main', 'sub', 'all']) AS level,
           unnest([template_id, left(template_id, colon - 1), substr(template_id, colon + 1),
                   'ALL']) AS name
    FROM (SELECT *, strpos(template_id, ':') AS colon FROM feedback)
    WHERE colon > 0
)
SELECT level, name, count(*) AS n_impressions, count(*) FILTER (is_clicked = 1) AS n_clicks,
       count(DISTINCT user_id) AS n_users, n_clicks / n_impressions AS click_rate
FROM levels
GROUP BY level, name
