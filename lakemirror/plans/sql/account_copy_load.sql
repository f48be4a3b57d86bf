WITH
cj_distinct AS (SELECT DISTINCT * FROM copy_jobs),
cj AS (
  SELECT job_id, batch, seq,
         CASE WHEN src_account IS NULL OR regexp_replace(src_account, '^\s+|\s+$', '', 'g') = '' THEN 'stlakesrc01' ELSE src_account END AS src_account,
         regexp_replace(src_container, '^\s+|\s+$', '', 'g') AS src_container,
         regexp_replace(regexp_replace(src_path, '^\s+|\s+$', '', 'g'), '^/+|/+$', '', 'g') AS src_path,
         CASE WHEN dst_account IS NULL OR regexp_replace(dst_account, '^\s+|\s+$', '', 'g') = '' THEN 'stlakedst01' ELSE dst_account END AS dst_account,
         regexp_replace(dst_container, '^\s+|\s+$', '', 'g') AS dst_container,
         regexp_replace(regexp_replace(coalesce(dst_path, src_path), '^\s+|\s+$', '', 'g'), '^/+|/+$', '', 'g') AS dst_path
  FROM cj_distinct),
cjr AS (
  SELECT *,
         CASE WHEN src_path IS NULL OR src_path = '' THEN 'empty_source_path'
              WHEN src_container IS NULL OR src_container = '' OR dst_container IS NULL OR dst_container = '' THEN 'empty_container'
         END AS reason
  FROM cj),
vcj AS (SELECT * FROM cjr WHERE reason IS NULL),
attempts AS (
  SELECT DISTINCT event_id, j.dst_account AS account, epoch_us(started_at) AS s, epoch_us(finished_at) AS e,
         CASE WHEN outcome = 'copied' THEN coalesce(bytes_copied, 0) ELSE 0 END AS bytes
  FROM transfer_events t JOIN vcj j USING (job_id) WHERE finished_at > started_at),
instants AS (SELECT account, s AS t FROM attempts UNION SELECT account, e FROM attempts),
spans AS (SELECT account, t, lead(t) OVER (PARTITION BY account ORDER BY t) AS u FROM instants),
running AS (
  SELECT p.account, p.t, p.u - p.t AS micros, count(*) AS n, sum(a.bytes / (a.e - a.s)) AS rate
  FROM spans p JOIN attempts a ON a.account = p.account AND a.s <= p.t AND a.e > p.t
  GROUP BY p.account, p.t, p.u)
SELECT account, n AS parallel_copies, sum(micros) / 1e6 AS seconds, sum(rate * micros) AS bytes_moved,
       sum(rate * micros) / 1e6 / (sum(micros) / 1e6) AS mb_per_second
FROM running GROUP BY account, n
