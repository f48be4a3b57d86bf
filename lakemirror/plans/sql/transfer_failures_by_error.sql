WITH
ev AS (SELECT DISTINCT * FROM transfer_events),
f AS (
  SELECT *, trim(regexp_replace(lower(regexp_replace(error, '(?is)requestid:.*$', '')), '\s+', ' ', 'g')) AS error_class
  FROM ev WHERE outcome = 'failed')
SELECT error_class, count(*) AS failures, count(DISTINCT run_id) AS runs, count(DISTINCT job_id) AS jobs,
       min(started_at) AS first_seen, max(started_at) AS last_seen
FROM f GROUP BY error_class
