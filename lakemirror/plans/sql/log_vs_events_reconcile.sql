WITH
labelled AS (
  SELECT run_id, job_id, logged_at, line_id,
         CASE WHEN starts_with(message, 'Final Job Status: ') THEN 'final_status'
              WHEN starts_with(message, 'Elapsed Time (Minutes): ') THEN 'elapsed_minutes'
              WHEN starts_with(message, 'Number of Copy Transfers Completed: ') THEN 'transfers_completed'
              WHEN starts_with(message, 'Number of Copy Transfers Failed: ') THEN 'transfers_failed' END AS label,
         trim(CASE WHEN starts_with(message, 'Final Job Status: ') THEN substr(message, 19)
                   WHEN starts_with(message, 'Elapsed Time (Minutes): ') THEN substr(message, 25)
                   WHEN starts_with(message, 'Number of Copy Transfers Completed: ') THEN substr(message, 37)
                   WHEN starts_with(message, 'Number of Copy Transfers Failed: ') THEN substr(message, 34) END) AS value
  FROM tool_log),
latest_label AS (
  SELECT run_id, label, value FROM labelled WHERE label IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY run_id, label ORDER BY logged_at DESC, line_id DESC) = 1),
status AS (
  SELECT r.run_id, r.job_id,
         max(value) FILTER (WHERE label = 'final_status') AS final_status,
         TRY_CAST(max(value) FILTER (WHERE label = 'elapsed_minutes') AS DOUBLE) AS elapsed_minutes,
         TRY_CAST(max(value) FILTER (WHERE label = 'transfers_completed') AS BIGINT) AS transfers_completed,
         TRY_CAST(max(value) FILTER (WHERE label = 'transfers_failed') AS BIGINT) AS transfers_failed
  FROM (SELECT run_id, max(job_id) AS job_id FROM tool_log GROUP BY run_id) r
  LEFT JOIN latest_label l USING (run_id)
  GROUP BY r.run_id, r.job_id),
ev AS (SELECT DISTINCT * FROM transfer_events),
finals AS (
  SELECT run_id, rel_path, outcome FROM ev
  QUALIFY row_number() OVER (PARTITION BY run_id, rel_path ORDER BY attempt DESC, started_at DESC) = 1),
ec AS (SELECT run_id, count(*) FILTER (WHERE outcome = 'copied') AS event_copied, count(*) FILTER (WHERE outcome = 'failed') AS event_failed FROM finals GROUP BY run_id)
SELECT coalesce(s.run_id, e.run_id) AS run_id, s.transfers_completed AS log_completed, s.transfers_failed AS log_failed,
       e.event_copied, e.event_failed,
       coalesce(s.transfers_completed = e.event_copied AND s.transfers_failed = e.event_failed, false) AS agrees
FROM status s FULL OUTER JOIN ec e ON s.run_id = e.run_id
