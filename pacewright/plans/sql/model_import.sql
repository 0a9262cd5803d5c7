-- Every number of every stored model.
-- uses: stored_models
SELECT ts, template_id, param, unnest(range(len(numbers)))::INT AS pos, unnest(numbers) AS entry
FROM (
    SELECT ts, template_id, unnest(['param_a', 'param_ani', 'param_b', 'param_theta']) AS param,
           unnest([a, m, b, theta]) AS numbers
    FROM stored_models
)
