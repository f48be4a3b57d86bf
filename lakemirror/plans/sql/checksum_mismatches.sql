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
listing_keys AS (SELECT DISTINCT account, container, root_path, listing_id, listed_at FROM file_listings),
current_ids AS (
  SELECT account, container, root_path, listing_id FROM listing_keys
  QUALIFY row_number() OVER (PARTITION BY account, container, root_path ORDER BY listed_at DESC, listing_id DESC) = 1),
cur AS (SELECT DISTINCT f.* FROM file_listings f JOIN current_ids USING (account, container, root_path, listing_id)),
job_sides AS (
  SELECT job_id, 'S' AS side, src_account AS account, src_container AS container, src_path AS root_path FROM vcj
  UNION ALL
  SELECT job_id, 'D', dst_account, dst_container, dst_path FROM vcj),
src_files AS (SELECT s.job_id, c.rel_path, c.size_bytes, c.modified_at, c.content_md5 FROM job_sides s JOIN cur c USING (account, container, root_path) WHERE s.side = 'S'),
dst_files AS (SELECT s.job_id, c.rel_path, c.size_bytes, c.modified_at, c.content_md5 FROM job_sides s JOIN cur c USING (account, container, root_path) WHERE s.side = 'D'),
plan AS (
  SELECT coalesce(s.job_id, d.job_id) AS job_id, coalesce(s.rel_path, d.rel_path) AS rel_path,
         s.size_bytes AS source_bytes, d.size_bytes AS destination_bytes,
         CASE WHEN s.rel_path IS NULL THEN 'destination_only'
              WHEN d.rel_path IS NULL THEN 'copy_new'
              WHEN s.modified_at > d.modified_at THEN 'copy_newer'
              WHEN s.size_bytes <> d.size_bytes THEN 'copy_resized'
              ELSE 'skip' END AS action,
         s.content_md5 AS source_md5, d.content_md5 AS destination_md5
  FROM src_files s FULL OUTER JOIN dst_files d ON s.job_id = d.job_id AND s.rel_path = d.rel_path)
SELECT job_id, rel_path, source_bytes AS size_bytes, source_md5, destination_md5 FROM plan
WHERE source_bytes = destination_bytes AND source_md5 IS NOT NULL AND destination_md5 IS NOT NULL
  AND lower(source_md5) <> lower(destination_md5)
