WITH
cj_distinct AS (SELECT DISTINCT * FROM copy_jobs),
cj AS (
  SELECT job_id,
         CASE WHEN src_account IS NULL OR regexp_replace(src_account, '^\s+|\s+$', '', 'g') = '' THEN 'stlakesrc01' ELSE src_account END AS src_account,
         regexp_replace(src_container, '^\s+|\s+$', '', 'g') AS src_container,
         regexp_replace(regexp_replace(src_path, '^\s+|\s+$', '', 'g'), '^/+|/+$', '', 'g') AS src_path,
         CASE WHEN dst_account IS NULL OR regexp_replace(dst_account, '^\s+|\s+$', '', 'g') = '' THEN 'stlakedst01' ELSE dst_account END AS dst_account,
         regexp_replace(dst_container, '^\s+|\s+$', '', 'g') AS dst_container,
         regexp_replace(regexp_replace(coalesce(dst_path, src_path), '^\s+|\s+$', '', 'g'), '^/+|/+$', '', 'g') AS dst_path
  FROM cj_distinct),
vcj AS (SELECT * FROM cj WHERE src_path <> '' AND src_container <> '' AND dst_container <> ''),
listing_keys AS (SELECT DISTINCT account, container, root_path, listing_id, listed_at FROM file_listings),
current_ids AS (
  SELECT account, container, root_path, listing_id FROM listing_keys
  QUALIFY row_number() OVER (PARTITION BY account, container, root_path ORDER BY listed_at DESC, listing_id DESC) = 1),
logs AS (
  SELECT DISTINCT f.account, f.container, f.root_path,
         CASE WHEN starts_with(f.rel_path, '_delta_log/') THEN '' ELSE substr(f.rel_path, 1, strpos(f.rel_path, '/_delta_log/') - 1) END AS sub
  FROM file_listings f JOIN current_ids USING (account, container, root_path, listing_id)
  WHERE starts_with(f.rel_path, '_delta_log/') OR contains(f.rel_path, '/_delta_log/')),
tables AS (
  SELECT v.job_id, v.src_account, v.src_container,
         CASE WHEN l.sub = '' THEN v.src_path ELSE v.src_path || '/' || l.sub END AS src_table_path,
         v.dst_account, v.dst_container,
         CASE WHEN l.sub = '' THEN v.dst_path ELSE v.dst_path || '/' || l.sub END AS dst_table_path
  FROM logs l JOIN vcj v ON v.src_account = l.account AND v.src_container = l.container AND v.src_path = l.root_path),
kj AS (SELECT DISTINCT * FROM check_jobs),
checks AS (
  SELECT coalesce(source_account, 'stlakesrc01') AS src_account, trim(source_container) AS src_container,
         regexp_replace(regexp_replace(source_directory, '^\s+|\s+$', '', 'g'), '^/+|/+$', '', 'g') AS src_table_path,
         coalesce(destination_account, 'stlakedst01') AS dst_account,
         trim(coalesce(destination_container, source_container)) AS dst_container,
         regexp_replace(regexp_replace(coalesce(destination_directory, source_directory), '^\s+|\s+$', '', 'g'), '^/+|/+$', '', 'g') AS dst_table_path
  FROM kj
  WHERE regexp_replace(coalesce(source_account, 'stlakesrc01'), '^\s+|\s+$', '', 'g') <> ''
    AND regexp_replace(coalesce(destination_account, 'stlakedst01'), '^\s+|\s+$', '', 'g') <> '')
SELECT t.job_id, t.src_account, t.src_container, t.src_table_path, t.dst_account, t.dst_container, t.dst_table_path
FROM tables t ANTI JOIN checks c USING (src_account, src_container, src_table_path, dst_account, dst_container, dst_table_path)
