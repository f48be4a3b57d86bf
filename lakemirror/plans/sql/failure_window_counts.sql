WITH
ev AS (SELECT DISTINCT * FROM transfer_events),
w AS (
  SELECT job_id, to_timestamp(floor(epoch(started_at) / 600) * 600) AS window_start, outcome FROM ev)
SELECT job_id, window_start, window_start + INTERVAL 10 MINUTE AS window_end,
       count(*) FILTER (WHERE outcome = 'failed') AS failed_attempts,
       count(*) FILTER (WHERE outcome = 'copied') AS copied_attempts
FROM w GROUP BY job_id, window_start
HAVING count(*) FILTER (WHERE outcome = 'failed') > 0
