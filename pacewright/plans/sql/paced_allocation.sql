-- The send list.
-- uses: allocation_stream
SELECT * EXCLUDE (n_eligible) FROM allocation_stream
