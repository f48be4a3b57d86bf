WITH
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
pins AS (
  SELECT o.job_id, d.latest_version AS pinned_version, o.source_account AS account, o.source_container AS container,
         o.source_directory AS table_path, o.group_column
  FROM okjobs o
  JOIN readable s ON s.account = o.source_account AND s.container = o.source_container AND s.table_path = o.source_directory
  JOIN readable d ON d.account = o.destination_account AND d.container = o.destination_container AND d.table_path = o.destination_directory
  WHERE d.latest_version <= s.latest_version),
pinned_live AS (
  SELECT * FROM (
    SELECT p.job_id, p.pinned_version, p.group_column, f.*,
           row_number() OVER (PARTITION BY p.job_id, f.path ORDER BY f.version DESC, f.line_no DESC) AS rn
    FROM pins p JOIN file_acts f USING (account, container, table_path)
    WHERE f.version <= p.pinned_version)
  WHERE rn = 1 AND kind = 'add'),
src_groups AS (
  SELECT p.job_id, CASE p.group_column WHEN 'date' THEN strftime(r.date, '%Y-%m-%d') WHEN 'region' THEN r.region WHEN 'status' THEN r.status WHEN 'note' THEN r.note WHEN 'device_id' THEN CAST(r.device_id AS VARCHAR) WHEN 'row_id' THEN CAST(r.row_id AS VARCHAR) END AS gv, count(*) AS n
  FROM pinned_live p JOIN table_rows r ON r.account = p.account AND r.container = p.container AND r.table_path = p.table_path AND r.file_path = p.path
  GROUP BY ALL),
dst_groups AS (
  SELECT k.job_id, CASE k.group_column WHEN 'date' THEN strftime(r.date, '%Y-%m-%d') WHEN 'region' THEN r.region WHEN 'status' THEN r.status WHEN 'note' THEN r.note WHEN 'device_id' THEN CAST(r.device_id AS VARCHAR) WHEN 'row_id' THEN CAST(r.row_id AS VARCHAR) END AS gv, count(*) AS n
  FROM ksides k JOIN snap r USING (account, container, table_path)
  WHERE k.side = 'D' AND k.job_id IN (SELECT job_id FROM pins) GROUP BY ALL)
SELECT coalesce(a.job_id, b.job_id) AS job_id, p.pinned_version, coalesce(a.gv, b.gv) AS group_value,
       a.n AS source_count, b.n AS destination_count,
       CASE WHEN a.n IS NULL THEN 'missing_in_source' WHEN b.n IS NULL THEN 'missing_in_destination' ELSE 'count_differs' END AS status
FROM src_groups a FULL OUTER JOIN dst_groups b ON a.job_id = b.job_id AND a.gv IS NOT DISTINCT FROM b.gv
JOIN (SELECT DISTINCT job_id, pinned_version FROM pins) p ON p.job_id = coalesce(a.job_id, b.job_id)
WHERE a.n IS DISTINCT FROM b.n
