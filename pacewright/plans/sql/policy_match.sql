-- The logged messages that each exploration weight would have sent too, by scoring every choice.
-- uses: stored_models, valid_feedback, listed_arms
WITH models AS (
    SELECT * FROM stored_models WHERE ts = (SELECT max(ts) FROM linucb_state)
), menu AS (
    SELECT l.*, coalesce(m, [1, 0, 0, 0, 1, 0, 0, 0, 1]) AS m,
           coalesce(theta, (SELECT theta FROM models WHERE template_id = 'ALL'), [0, 0, 0]) AS theta
    FROM listed_arms l LEFT JOIN (FROM models WHERE trained) USING (template_id)
), messages AS (
    SELECT row_number() OVER () AS message, job_id, template_id AS logged, r, [1, f1, f2] AS x, v.ts
    FROM valid_feedback f ASOF JOIN (SELECT DISTINCT ts FROM template_catalog) v ON f.ts > v.ts
    WHERE f.ts > (SELECT max(ts) FROM linucb_state)
), scored AS (
    SELECT message, job_id, logged, r, template_id, list_dot_product(theta, x) AS mean,
           list_dot_product([list_dot_product(m[i:i + 2], x) FOR i IN [1, 4, 7]], x) AS spread,
           unnest(['greedy', 'mild', 'bold']) AS policy, unnest([0, 0.2, 1]::DOUBLE[]) AS alpha
    FROM messages JOIN menu USING (ts, job_id)
), picks AS (
    SELECT * FROM scored
    QUALIFY row_number() OVER (
        PARTITION BY message, policy
        ORDER BY mean + alpha * sqrt(greatest(spread, 0)) DESC, template_id
    ) = 1
)
SELECT policy, job_id, count(*) AS n_rows, count(*) FILTER (logged = template_id) AS n_matched,
       count(*) FILTER (logged = template_id AND r = 1) AS n_matched_clicks,
       avg(r) FILTER (logged = template_id) AS matched_rate
FROM picks
GROUP BY ALL
