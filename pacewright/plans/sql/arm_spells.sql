-- Each arm's unbroken runs of catalog versions.
-- uses: listed_arms, valid_feedback, batch_versions
WITH versions AS (
    SELECT ts, row_number() OVER (ORDER BY ts) AS place
    FROM (SELECT DISTINCT ts FROM template_catalog)
), trained AS (
    SELECT version AS ts, template_id, count(*) AS n
    FROM valid_feedback JOIN batch_versions USING (ts)
    GROUP BY version, template_id
), listings AS (
    SELECT *, place - row_number() OVER (PARTITION BY template_id ORDER BY ts) AS spell
    FROM (SELECT DISTINCT ts, template_id FROM listed_arms)
    JOIN versions USING (ts)
    LEFT JOIN trained USING (ts, template_id)
)
SELECT template_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_versions,
       max(ts) = (SELECT max(ts) FROM versions) AS still_listed,
       coalesce(sum(n), 0)::BIGINT AS n_impressions, min(ts) FILTER (n > 0) AS first_trained_ts
FROM listings
GROUP BY template_id, spell
