-- Each campaign's cumulative reach over the 96 wall-clock slots of a day.
-- uses: addressed_messages
WITH firsts AS (
    SELECT job_id, business_day AS ds,
           min(hour(sent_local) * 4 + minute(sent_local) // 15) AS first_slot
    FROM addressed_messages
    GROUP BY job_id, business_day, user_id
)
SELECT job_id, ds, (slot // 4)::INT AS hh, (slot % 4 * 15)::INT AS mm,
       count(*) FILTER (first_slot <= slot) AS target_num, target_num / count(*) AS day_share
FROM (SELECT *, unnest(range(96)) AS slot FROM firsts)
GROUP BY job_id, ds, slot
