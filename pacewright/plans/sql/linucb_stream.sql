-- The models of the newest catalog version.
-- uses: linucb_backfill
SELECT * EXCLUDE (ts), ts FROM linucb_backfill WHERE ts = (SELECT max(ts) FROM template_catalog)
