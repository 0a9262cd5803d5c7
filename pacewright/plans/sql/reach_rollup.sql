-- Distinct users before each tick of a business day.
-- uses: addressed_messages
WITH days AS (
    SELECT DISTINCT business_day, strptime(business_day, '%Y%m%d') AS day FROM addressed_messages
), ticks AS (
    SELECT business_day, tick
    FROM (SELECT *, unnest(range(day, day + INTERVAL 2 DAY, INTERVAL 15 MINUTE)) AS tick FROM days)
    WHERE timezone('America/Los_Angeles', timezone('UTC', tick - INTERVAL 8 HOUR))::DATE = day
), counts AS (
    SELECT job_id, iscons, tick, count(DISTINCT user_id) AS consumed_uv_num
    FROM addressed_messages JOIN ticks USING (business_day)
    WHERE iscons IS NOT NULL AND sent_at < tick
    GROUP BY ALL
)
SELECT job_id, iscons, strftime(tick, '%Y%m%d') AS ds, hour(tick)::INT AS hh,
       minute(tick)::INT AS mm, consumed_uv_num
FROM counts
