-- Every tick in the span of the plan days and report days, on both clocks.
WITH days AS (
    SELECT strptime(ds, '%Y%m%d') AS day
    FROM (SELECT ds FROM delivery_plan UNION SELECT ds FROM consumption)
), ticks AS (
    SELECT unnest(range(min(day), max(day) + INTERVAL 4 DAY, INTERVAL 15 MINUTE)) AS tick FROM days
)
SELECT tick, strftime(tick, '%Y%m%d%H%M%S') AS ts,
       timezone('America/Los_Angeles', timezone('UTC', tick - INTERVAL 8 HOUR)) AS wall,
       strftime(wall, '%Y%m%d') AS business_day,
       strftime(wall - INTERVAL 2 DAY, '%Y%m%d') AS plan_day,
       hour(wall) = 0 AND minute(wall) = 0 AS day_start
FROM ticks
