-- Messages with a campaign, a user and a send time, placed on the business clock.
SELECT *, timezone('America/Los_Angeles', timezone('UTC', sent_at - INTERVAL 8 HOUR)) AS sent_local,
       strftime(sent_local, '%Y%m%d') AS business_day
FROM feedback
WHERE job_id IS NOT NULL AND user_id IS NOT NULL AND sent_at IS NOT NULL
