WITH
ev AS (SELECT DISTINCT * FROM transfer_events),
c AS (
  SELECT run_id, max(job_id) AS job_id, CAST(coalesce(sum(bytes_copied), 0) AS BIGINT) AS bytes_copied, count(*) AS copied_files,
         (epoch_us(max(finished_at)) - epoch_us(min(started_at))) / 1000000.0 AS busy_seconds
  FROM ev WHERE outcome = 'copied' GROUP BY run_id)
SELECT run_id, job_id, bytes_copied, copied_files, busy_seconds,
       CASE WHEN busy_seconds <> 0 THEN bytes_copied / 1000000.0 / busy_seconds END AS mb_per_second
FROM c
