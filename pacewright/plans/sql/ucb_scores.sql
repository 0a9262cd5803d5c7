-- Every candidate against every arm of its campaign.
-- uses: stored_models, listed_arms, parsed_features
WITH models AS (
    SELECT * FROM stored_models
    WHERE ts = (SELECT max(ts) FROM linucb_state WHERE ts <= '20241103110000')
), menu AS (
    SELECT job_id, template_id, coalesce(m, [1, 0, 0, 0, 1, 0, 0, 0, 1]) AS m,
           coalesce(theta, (SELECT theta FROM models WHERE template_id = 'ALL'), [0, 0, 0]) AS theta
    FROM listed_arms l LEFT JOIN (FROM models WHERE trained) USING (template_id)
    WHERE l.ts = (SELECT max(ts) FROM template_catalog WHERE ts <= '20241103110000')
), contexts AS (
    SELECT candidate_id, job_id, [1, f1, f2] AS x
    FROM send_candidates JOIN parsed_features USING (feature)
    WHERE status = 'ok'
)
SELECT candidate_id, template_id, list_dot_product(theta, x) AS mean,
       sqrt(greatest(list_dot_product([list_dot_product(m[i:i + 2], x) FOR i IN [1, 4, 7]], x), 0))
           AS width,
       mean + 0.2 * width AS score
FROM contexts JOIN menu USING (job_id)
