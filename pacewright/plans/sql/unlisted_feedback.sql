-- Feedback whose catalog version does not list its template.
-- uses: listed_arms, batch_versions
SELECT template_id, count(*) AS n_impressions, count(*) FILTER (is_clicked = 1) AS n_clicks,
       min(ts) AS first_ts, max(ts) AS last_ts,
       template_id IN (SELECT template_id FROM listed_arms) AS ever_listed
FROM feedback f JOIN batch_versions USING (ts)
WHERE template_id IS NOT NULL
  AND NOT EXISTS (FROM listed_arms l WHERE l.ts = version AND l.template_id = f.template_id)
GROUP BY template_id
