-- The catalog version whose run takes each feedback batch in.
SELECT ts, (SELECT min(c.ts) FROM template_catalog c WHERE c.ts >= f.ts) AS version
FROM (SELECT DISTINCT ts FROM feedback) f
