-- Predicted against observed click rates in twenty bands.
-- uses: stored_models, valid_feedback
WITH models AS (
    SELECT * FROM stored_models WHERE ts = (SELECT max(ts) FROM linucb_state)
), chosen AS (
    SELECT f1, f2, r, if(own.theta IS NULL, 'pooled', 'arm') AS model_kind,
           coalesce(own.theta, (SELECT theta FROM models WHERE template_id = 'ALL'), [0, 0, 0]) AS w
    FROM valid_feedback f
    LEFT JOIN (FROM models WHERE trained AND template_id <> 'ALL') own USING (template_id)
    WHERE f.ts > (SELECT max(ts) FROM linucb_state)
)
SELECT model_kind, least(floor(20 * p), 19)::INT AS band, count(*) AS n_rows,
       sum(r)::BIGINT AS n_clicks, avg(p) AS mean_predicted, avg(r) AS click_rate
FROM (SELECT *, least(greatest(w[1] + w[2] * f1 + w[3] * f2, 0), 1) AS p FROM chosen)
GROUP BY ALL
