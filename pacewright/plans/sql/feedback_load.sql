-- Feedback by batch and by the status of its feature.
-- uses: parsed_features
SELECT ts, status, count(*) AS n_rows, count(*) FILTER (is_clicked = 1) AS n_clicks,
       sum(f1) AS f1_sum, sum(f2) AS f2_sum
FROM feedback f JOIN parsed_features p ON f.feature IS NOT DISTINCT FROM p.feature
GROUP BY ALL
