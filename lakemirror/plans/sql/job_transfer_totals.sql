WITH
ev AS (SELECT DISTINCT * FROM transfer_events)
SELECT job_id, count(DISTINCT run_id) AS runs,
       count(DISTINCT rel_path) FILTER (WHERE outcome = 'copied') AS files_copied,
       CAST(coalesce(sum(bytes_copied) FILTER (WHERE outcome = 'copied'), 0) AS BIGINT) AS bytes_copied,
       count(*) FILTER (WHERE outcome = 'failed') AS failed_attempts,
       count(*) FILTER (WHERE outcome = 'started') AS unfinished_attempts
FROM ev GROUP BY job_id
