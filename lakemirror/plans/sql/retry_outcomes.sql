WITH
ev AS (SELECT DISTINCT * FROM transfer_events),
finals AS (
  SELECT run_id, job_id, rel_path, attempt, outcome FROM ev
  QUALIFY row_number() OVER (PARTITION BY run_id, rel_path ORDER BY attempt DESC, started_at DESC) = 1),
failed_before AS (SELECT DISTINCT f.run_id, f.rel_path FROM finals f JOIN ev e ON e.run_id = f.run_id AND e.rel_path = f.rel_path AND e.outcome = 'failed' AND e.attempt < f.attempt)
SELECT f.run_id, max(f.job_id) AS job_id,
       count(*) FILTER (WHERE f.outcome = 'copied' AND f.attempt = 1) AS first_try_copied,
       count(*) FILTER (WHERE f.outcome = 'copied' AND b.run_id IS NOT NULL) AS retry_copied,
       count(*) FILTER (WHERE f.outcome = 'failed') AS failed_final,
       count(*) FILTER (WHERE f.outcome = 'started') AS unfinished
FROM finals f LEFT JOIN failed_before b USING (run_id, rel_path)
GROUP BY f.run_id
