WITH
ev AS (SELECT DISTINCT * FROM transfer_events),
latest AS (
  SELECT *, count(*) OVER (PARTITION BY job_id, rel_path) AS attempts,
         row_number() OVER (PARTITION BY job_id, rel_path ORDER BY started_at DESC, attempt DESC, event_id DESC) AS rn
  FROM ev)
SELECT job_id, rel_path, attempts, run_id AS last_run_id, outcome AS last_outcome, started_at AS last_started_at,
       finished_at AS last_finished_at, bytes_copied AS last_bytes_copied
FROM latest WHERE rn = 1
