-- Every candidate's decision, while feedback and reports move the models and prices on.
-- uses: live_decisions
SELECT * EXCLUDE (terms) FROM live_decisions WHERE terms = 'updated'
