-- Every candidate's decision, under the catalog, models and prices of the moment it was queued.
-- The terms are either the 'stored' snapshots alone, or are 'updated' from feedback and reports.
-- uses: live_models, knapsack_runs, listed_arms, parsed_features
WITH prices AS (
    SELECT terms, ts, job_id, iscons, max(theta) AS weight, max(dual) AS dual
    FROM (SELECT *, 'stored' AS terms FROM knapsack_state
          UNION ALL SELECT *, 'updated' FROM knapsack_state WHERE ts < '20241103110000'
          UNION ALL BY NAME
          SELECT *, 'updated' AS terms FROM knapsack_runs WHERE since = '20241103110000 on time')
    GROUP BY ALL
), models AS (
    SELECT *, 'stored' AS terms FROM stored_models UNION ALL SELECT *, 'updated' FROM live_models
), placed AS (
    SELECT c.*, v.ts AS version, m.ts AS model_ts, p.ts AS price_ts
    FROM (SELECT *, strftime(queued_at, '%Y%m%d%H%M%S') AS now,
                 strftime(queued_at - INTERVAL 15 MINUTE, '%Y%m%d%H%M%S') AS earlier,
                 unnest(['stored', 'updated']) AS terms
          FROM live_candidates) c
    ASOF LEFT JOIN (SELECT DISTINCT ts FROM template_catalog) v ON now >= v.ts
    ASOF LEFT JOIN (SELECT DISTINCT terms, ts FROM models) m ON m.terms = c.terms AND now >= m.ts
    ASOF LEFT JOIN (SELECT DISTINCT terms, ts FROM prices) p
        ON p.terms = c.terms AND earlier >= p.ts
), choices AS (
    SELECT c.terms, candidate_id, l.template_id, [1, f1, f2] AS x,
           coalesce(own.m, [1, 0, 0, 0, 1, 0, 0, 0, 1]) AS inverse,
           coalesce(own.theta, pooled.theta, [0, 0, 0]) AS w
    FROM placed c
    JOIN (FROM parsed_features WHERE status = 'ok') USING (feature)
    JOIN listed_arms l ON l.ts = version AND l.job_id = c.job_id
    LEFT JOIN (FROM models WHERE trained) own
        ON own.terms = c.terms AND own.ts = model_ts AND own.template_id = l.template_id
    LEFT JOIN (FROM models WHERE template_id = 'ALL') pooled
        ON pooled.terms = c.terms AND pooled.ts = model_ts
), best AS (
    SELECT terms, candidate_id, template_id, list_dot_product(w, x) + 0.2 * sqrt(greatest(
        list_dot_product([list_dot_product(inverse[i:i + 2], x) FOR i IN [1, 4, 7]], x), 0
    )) AS score
    FROM choices
    QUALIFY row_number()
        OVER (PARTITION BY terms, candidate_id ORDER BY score DESC, template_id) = 1
), offers AS (
    SELECT c.terms, candidate_id, user_id, c.job_id, c.iscons, queued_at, template_id, score,
           model_ts, price_ts,
           if(user_id NOT NULL AND score > 0 AND weight > 0, score * dual, NULL) priority
    FROM placed c
    LEFT JOIN best USING (terms, candidate_id)
    LEFT JOIN prices p
        ON p.terms = c.terms AND p.ts = price_ts AND p.job_id = c.job_id AND p.iscons = c.iscons
)
SELECT *, CASE WHEN score IS NULL THEN 'unscored'
               WHEN priority IS NULL THEN 'ineligible'
               WHEN row_number() OVER moment = 1 THEN 'send'
               ELSE 'outranked'
          END AS decision
FROM offers
WINDOW moment AS (
    PARTITION BY terms, user_id, queued_at ORDER BY priority DESC NULLS LAST, candidate_id
)
