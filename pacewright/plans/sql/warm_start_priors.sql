-- The model that each listed key starts from.
-- uses: catalog_arms, stored_models
WITH keys AS (
    SELECT *, (SELECT max(s.ts) FROM linucb_state s WHERE s.ts < k.ts) AS previous_ts
    FROM catalog_arms k
), priors AS (
    SELECT k.ts, k.template_id,
           CASE own.trained WHEN true THEN 'trained' WHEN false THEN 'untrained' ELSE 'new'
           END AS origin,
           if(own.trained, own.a, [1, 0, 0, 0, 1, 0, 0, 0, 1]) AS a,
           if(own.trained, own.b, coalesce(pooled.theta, [0, 0, 0])) AS b,
           if(own.trained, own.theta, coalesce(pooled.theta, [0, 0, 0])) AS theta
    FROM keys k
    LEFT JOIN stored_models own ON own.ts = previous_ts AND own.template_id = k.template_id
    LEFT JOIN stored_models pooled ON pooled.ts = previous_ts AND pooled.template_id = 'ALL'
)
SELECT ts, template_id, origin, a[1] AS a00, a[2] AS a01, a[3] AS a02, a[5] AS a11, a[6] AS a12,
       a[9] AS a22, b[1] AS b0, b[2] AS b1, b[3] AS b2,
       theta[1] AS theta0, theta[2] AS theta1, theta[3] AS theta2
FROM priors
