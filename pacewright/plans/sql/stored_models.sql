-- The text models as lists of numbers.
SELECT ts, template_id,
       string_split(trim(param_a, '[] '), ',')::DOUBLE[] AS a,
       string_split(trim(param_ani, '[] '), ',')::DOUBLE[] AS m,
       string_split(trim(param_b, '[] '), ',')::DOUBLE[] AS b,
       string_split(trim(param_theta, '[] '), ',')::DOUBLE[] AS theta,
       a <> [1, 0, 0, 0, 1, 0, 0, 0, 1] AS trained
FROM linucb_state
