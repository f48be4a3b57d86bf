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
vcj AS (SELECT * FROM cjr WHERE reason IS NULL)
SELECT job_id, batch, seq, src_account, src_container, src_path, dst_account, dst_container, dst_path,
       reason IS NULL AS valid, reason
FROM cjr
