-- Every candidate's decision, on the models and prices as they are stored.
-- uses: live_decisions
SELECT * EXCLUDE (terms) FROM live_decisions WHERE terms = 'stored'
