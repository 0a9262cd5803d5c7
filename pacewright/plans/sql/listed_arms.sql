-- The arms that each campaign lists in each catalog version.
SELECT DISTINCT ts, job_id,
       main || ':' || unnest(string_split(sub_template_infor, ',')) AS template_id
FROM (SELECT *, unnest(string_split(main_template_infor, ',')) AS main FROM template_catalog)
WHERE id = 0
