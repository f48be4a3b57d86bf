WITH RECURSIVE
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
kj_distinct AS (SELECT DISTINCT * FROM check_jobs),
kj AS (
  SELECT job_id, batch, seq,
         coalesce(source_account, 'stlakesrc01') AS source_account, source_container, source_directory,
         coalesce(destination_account, 'stlakedst01') AS destination_account,
         coalesce(destination_container, source_container) AS destination_container,
         coalesce(destination_directory, source_directory) AS destination_directory,
         coalesce(group_column, 'date') AS group_column
  FROM kj_distinct),
kjr AS (
  SELECT *, CASE WHEN regexp_replace(source_account, '^\s+|\s+$', '', 'g') = '' OR regexp_replace(destination_account, '^\s+|\s+$', '', 'g') = '' THEN 'empty_account' END AS reason
  FROM kj),
vkj AS (SELECT * FROM kjr WHERE reason IS NULL),
reads AS (
  SELECT 'copy' AS kind, job_id, src_account AS account, src_container AS container, src_path AS path FROM vcj
  UNION SELECT 'check', job_id, source_account, source_container, regexp_replace(regexp_replace(source_directory, '^\s+|\s+$', '', 'g'), '^/+|/+$', '', 'g') FROM vkj
  UNION SELECT 'check', job_id, destination_account, destination_container, regexp_replace(regexp_replace(destination_directory, '^\s+|\s+$', '', 'g'), '^/+|/+$', '', 'g') FROM vkj),
edges AS (
  SELECT DISTINCT r.kind, r.job_id, w.job_id AS needs
  FROM reads r JOIN vcj w ON w.dst_account = r.account AND w.dst_container = r.container
   AND (r.path = w.dst_path OR r.path = '' OR w.dst_path = '' OR starts_with(r.path, w.dst_path || '/') OR starts_with(w.dst_path, r.path || '/'))
  WHERE r.kind = 'check' OR r.job_id <> w.job_id),
jobs AS (SELECT DISTINCT kind, job_id FROM reads),
-- Lengths of all chains that end in a job; on a cycle they exceed the number of copy jobs.
chains AS (
  SELECT kind, job_id, 1 AS n FROM jobs
  UNION
  SELECT e.kind, e.job_id, c.n + 1 FROM chains c JOIN edges e ON c.kind = 'copy' AND c.job_id = e.needs
  WHERE c.n <= (SELECT count(*) + 1 FROM vcj))
SELECT kind, job_id, (SELECT count(*) FROM edges e WHERE e.kind = c.kind AND e.job_id = c.job_id) AS depends_on,
       CASE WHEN max(n) <= (SELECT count(*) + 1 FROM vcj) THEN max(n) END AS step
FROM chains c GROUP BY kind, job_id
