-- Feedback rows with a valid feature, and r for a click.
-- uses: parsed_features
SELECT *, if(is_clicked = 1, 1, 0) AS r
FROM feedback JOIN parsed_features USING (feature)
WHERE status = 'ok'
