-- Each message's update terms.
-- uses: valid_feedback
SELECT impression_id, template_id, 1::DOUBLE AS a00, f1 AS a01, f2 AS a02, f1 * f1 AS a11,
       f1 * f2 AS a12, f2 * f2 AS a22, r::DOUBLE AS b0, r * f1 AS b1, r * f2 AS b2
FROM valid_feedback
