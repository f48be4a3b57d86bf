WITH
ev AS (SELECT DISTINCT * FROM transfer_events),
finals AS (
  SELECT run_id, rel_path, outcome FROM ev
  QUALIFY row_number() OVER (PARTITION BY run_id, rel_path ORDER BY attempt DESC, started_at DESC) = 1),
per_run AS (
  SELECT run_id, max(job_id) AS job_id,
         CAST(coalesce(sum(bytes_copied) FILTER (WHERE outcome = 'copied'), 0) AS BIGINT) AS bytes_copied,
         (epoch_us(max(greatest(started_at, coalesce(finished_at, started_at)))) - epoch_us(min(started_at))) / 1000000.0 AS elapsed_seconds
  FROM ev GROUP BY run_id),
final_counts AS (
  SELECT run_id, count(*) FILTER (WHERE outcome = 'copied') AS files_copied,
         count(*) FILTER (WHERE outcome = 'failed') AS files_failed,
         count(*) FILTER (WHERE outcome = 'started') AS files_unfinished
  FROM finals GROUP BY run_id)
SELECT r.run_id, r.job_id, f.files_copied, f.files_failed, f.files_unfinished, r.bytes_copied, r.elapsed_seconds,
       CASE WHEN f.files_unfinished > 0 THEN 'Cancelled' WHEN f.files_failed > 0 THEN 'CompletedWithErrors' ELSE 'Completed' END AS status
FROM per_run r JOIN final_counts f USING (run_id)
