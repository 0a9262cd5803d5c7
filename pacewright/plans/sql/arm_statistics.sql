-- Sums of the update terms per batch, for each arm and pooled.
-- uses: valid_feedback
SELECT ts, template_id, count(*) AS n_impressions, sum(r)::BIGINT AS n_clicks, sum(f1) AS a01,
       sum(f2) AS a02, sum(f1 * f1) AS a11, sum(f1 * f2) AS a12, sum(f2 * f2) AS a22,
       sum(r * f1) AS b1, sum(r * f2) AS b2
FROM (
    SELECT ts, template_id, f1, f2, r FROM valid_feedback WHERE template_id <> 'ALL'
    UNION ALL
    SELECT ts, 'ALL', f1, f2, r FROM valid_feedback
)
GROUP BY ALL
