-- The stored models and the runs that follow them, as lists of numbers.
-- uses: stored_models, linucb_backfill
FROM stored_models
UNION ALL
SELECT ts, template_id, [a00, a01, a02, a01, a11, a12, a02, a12, a22] AS a,
       [inv00, inv01, inv02, inv01, inv11, inv12, inv02, inv12, inv22], [b0, b1, b2],
       [theta0, theta1, theta2], a <> [1, 0, 0, 0, 1, 0, 0, 0, 1]
FROM linucb_backfill
