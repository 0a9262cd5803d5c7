-- Each version's arms and the pooled key.
-- uses: listed_arms
SELECT ts, template_id, count(DISTINCT job_id) AS n_jobs FROM listed_arms GROUP BY ALL
UNION ALL
SELECT ts, 'ALL', count(DISTINCT job_id)
FROM (SELECT DISTINCT ts FROM template_catalog) LEFT JOIN listed_arms USING (ts)
GROUP BY ts
