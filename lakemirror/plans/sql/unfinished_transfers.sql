WITH
ev AS (SELECT DISTINCT * FROM transfer_events)
SELECT event_id, run_id, job_id, rel_path, attempt, started_at FROM ev WHERE outcome = 'started'
