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
  FROM src_files s FULL OUTER JOIN dst_files d ON s.job_id = d.job_id AND s.rel_path = d.rel_path),
totals AS (
  SELECT job_id,
         count(*) FILTER (WHERE action IN ('copy_new', 'copy_newer', 'copy_resized')) AS files_to_copy,
         CAST(coalesce(sum(source_bytes) FILTER (WHERE action IN ('copy_new', 'copy_newer', 'copy_resized')), 0) AS BIGINT) AS bytes_to_copy,
         count(*) FILTER (WHERE action = 'skip') AS files_skipped,
         count(*) FILTER (WHERE action = 'destination_only') AS files_destination_only
  FROM plan GROUP BY job_id),
ev AS (SELECT DISTINCT * FROM transfer_events),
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
lines AS (SELECT DISTINCT account, container, table_path, version, line_no, file_modified_at, action FROM delta_log),
acts AS (SELECT *, json_keys(action::JSON)[1] AS kind, action::JSON AS j FROM lines),
tstate AS (
  SELECT account, container, table_path, max(version) AS latest_version, count(DISTINCT version) AS commits,
         max(CASE WHEN kind = 'protocol' THEN (j->'protocol'->>'minReaderVersion')::INTEGER END) AS reader_version
  FROM acts GROUP BY ALL),
readable AS (
  SELECT account, container, table_path, latest_version FROM tstate
  WHERE commits = latest_version + 1 AND coalesce(reader_version, 1) <= 1),
file_acts AS (
  SELECT account, container, table_path, version, line_no, kind,
         CASE WHEN kind = 'add' THEN j->'add'->>'path' ELSE j->'remove'->>'path' END AS path,
         (j->'add'->>'size')::BIGINT AS size_bytes,
         j->'add'->'partitionValues'->>'region' AS partition_value,
         (j->'add'->>'modificationTime')::BIGINT AS modification_ms
  FROM acts WHERE kind IN ('add', 'remove')),
winners AS (
  SELECT * FROM file_acts
  QUALIFY row_number() OVER (PARTITION BY account, container, table_path, path ORDER BY version DESC, line_no DESC) = 1),
live AS (SELECT w.* FROM winners w JOIN readable USING (account, container, table_path) WHERE w.kind = 'add'),
snap AS (
  SELECT r.* FROM table_rows r
  JOIN live l ON r.account = l.account AND r.container = l.container AND r.table_path = l.table_path AND r.file_path = l.path),
ksides AS (
  SELECT job_id, 'S' AS side, source_account AS account, source_container AS container, source_directory AS table_path, group_column FROM vkj
  UNION ALL
  SELECT job_id, 'D', destination_account, destination_container, destination_directory, group_column FROM vkj),
okjobs AS (
  SELECT v.* FROM vkj v
  JOIN readable s ON s.account = v.source_account AND s.container = v.source_container AND s.table_path = v.source_directory
  JOIN readable d ON d.account = v.destination_account AND d.container = v.destination_container AND d.table_path = v.destination_directory),
side_groups AS (
  SELECT k.job_id, k.side, CASE k.group_column WHEN 'date' THEN strftime(r.date, '%Y-%m-%d') WHEN 'region' THEN r.region WHEN 'status' THEN r.status WHEN 'note' THEN r.note WHEN 'device_id' THEN CAST(r.device_id AS VARCHAR) WHEN 'row_id' THEN CAST(r.row_id AS VARCHAR) END AS gv, count(*) AS n
  FROM ksides k JOIN snap r USING (account, container, table_path)
  WHERE k.job_id IN (SELECT job_id FROM okjobs)
  GROUP BY ALL),
cmp AS (
  SELECT coalesce(a.job_id, b.job_id) AS job_id, coalesce(a.gv, b.gv) AS group_value,
         a.n AS source_count, b.n AS destination_count
  FROM (SELECT * FROM side_groups WHERE side = 'S') a
  FULL OUTER JOIN (SELECT * FROM side_groups WHERE side = 'D') b
  ON a.job_id = b.job_id AND a.gv IS NOT DISTINCT FROM b.gv),
mism AS (
  SELECT job_id, group_value, source_count, destination_count,
         CASE WHEN source_count IS NULL THEN 'missing_in_source'
              WHEN destination_count IS NULL THEN 'missing_in_destination'
              ELSE 'count_differs' END AS status
  FROM cmp WHERE source_count IS DISTINCT FROM destination_count),
per_job AS (
  SELECT o.job_id, o.batch, o.seq, coalesce(sum(c.source_count), 0) AS s, coalesce(sum(c.destination_count), 0) AS d
  FROM okjobs o LEFT JOIN cmp c USING (job_id) GROUP BY o.job_id, o.batch, o.seq),
commit_infos AS (SELECT account, container, table_path, version, line_no, file_modified_at, j->'commitInfo' AS c FROM acts WHERE kind = 'commitInfo'),
hist AS (
  SELECT account, container, table_path, version,
         c->>'operation' AS operation,
         CASE WHEN (c->'operationParameters') IS NULL THEN NULL ELSE list_sort(list_transform(json_keys((c->'operationParameters')), lambda k: {'key': k, 'value': (c->'operationParameters')->>k})) END AS operationParameters,
         CASE WHEN (c->'operationMetrics') IS NULL THEN NULL ELSE list_sort(list_transform(json_keys((c->'operationMetrics')), lambda k: {'key': k, 'value': (c->'operationMetrics')->>k})) END AS operationMetrics,
         list_sort(list_transform(list_filter(json_keys(c), lambda k: k NOT IN ('timestamp', 'operation', 'operationParameters', 'operationMetrics')), lambda k: {'key': k, 'value': c->>k})) AS extra
  FROM commit_infos JOIN readable USING (account, container, table_path)),
job_hist AS (
  SELECT k.job_id, k.side, h.version, h.operation, h.operationParameters, h.operationMetrics, h.extra
  FROM ksides k JOIN hist h USING (account, container, table_path)
  WHERE k.job_id IN (SELECT job_id FROM okjobs)),
hist_diff AS (
  SELECT job_id, count(*) AS h FROM (
    SELECT job_id, version, operation, operationParameters, operationMetrics, extra FROM job_hist WHERE side = 'S'
    EXCEPT
    SELECT job_id, version, operation, operationParameters, operationMetrics, extra FROM job_hist WHERE side = 'D')
  GROUP BY job_id),
group_diff AS (SELECT job_id, count(*) AS m FROM mism GROUP BY job_id),
checks AS (
  SELECT job_id, batch, seq, 'total_rows' AS check_name, abs(s - d) AS disc FROM per_job
  UNION ALL
  SELECT p.job_id, p.batch, p.seq, 'rows_per_group', coalesce(g.m, 0) FROM per_job p LEFT JOIN group_diff g USING (job_id)
  UNION ALL
  SELECT p.job_id, p.batch, p.seq, 'history', coalesce(h.h, 0) FROM per_job p LEFT JOIN hist_diff h USING (job_id)),
unreadable AS (
  SELECT v.job_id, v.batch, v.seq, 'readable' AS check_name,
         (CASE WHEN s.table_path IS NULL THEN 1 ELSE 0 END) + (CASE WHEN d.table_path IS NULL THEN 1 ELSE 0 END) AS disc
  FROM vkj v
  LEFT JOIN readable s ON s.account = v.source_account AND s.container = v.source_container AND s.table_path = v.source_directory
  LEFT JOIN readable d ON d.account = v.destination_account AND d.container = v.destination_container AND d.table_path = v.destination_directory
  WHERE v.job_id NOT IN (SELECT job_id FROM okjobs)),
vb AS (
SELECT job_id, batch, seq, check_name, disc = 0 AS passed, CAST(disc AS BIGINT) AS discrepancies FROM checks
UNION ALL
SELECT job_id, batch, seq, check_name, false AS passed, CAST(disc AS BIGINT) AS discrepancies FROM unreadable),
verdicts AS (SELECT job_id, bool_and(passed) AS passed FROM vb GROUP BY job_id),
run_starts AS (SELECT job_id, run_id, min(started_at) AS first_start FROM ev GROUP BY job_id, run_id),
last_runs AS (
  SELECT job_id, run_id AS last_run_id FROM run_starts
  QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY first_start DESC, run_id DESC) = 1),
finals AS (
  SELECT run_id, rel_path, outcome FROM ev
  QUALIFY row_number() OVER (PARTITION BY run_id, rel_path ORDER BY attempt DESC, started_at DESC) = 1),
run_status AS (
  SELECT run_id, CASE WHEN count(*) FILTER (WHERE outcome = 'started') > 0 THEN 'Cancelled'
                      WHEN count(*) FILTER (WHERE outcome = 'failed') > 0 THEN 'CompletedWithErrors'
                      ELSE 'Completed' END AS status
  FROM finals GROUP BY run_id),
check_keys AS (
  SELECT job_id AS check_job_id, source_account AS src_account, trim(source_container) AS src_container,
         regexp_replace(regexp_replace(source_directory, '^\s+|\s+$', '', 'g'), '^/+|/+$', '', 'g') AS src_path, destination_account AS dst_account,
         trim(destination_container) AS dst_container, regexp_replace(regexp_replace(destination_directory, '^\s+|\s+$', '', 'g'), '^/+|/+$', '', 'g') AS dst_path
  FROM vkj),
check_pass AS (
  SELECT v.job_id, bool_and(coalesce(r.passed, false)) AS check_passed
  FROM vcj v JOIN check_keys k USING (src_account, src_container, src_path, dst_account, dst_container, dst_path)
  LEFT JOIN verdicts r ON r.job_id = k.check_job_id
  GROUP BY v.job_id)
SELECT v.job_id, l.last_run_id, s.status AS last_run_status, coalesce(t.files_to_copy, 0) AS pending_files, c.check_passed
FROM vcj v
LEFT JOIN last_runs l USING (job_id)
LEFT JOIN run_status s ON s.run_id = l.last_run_id
LEFT JOIN totals t ON t.job_id = v.job_id
LEFT JOIN check_pass c ON c.job_id = v.job_id
