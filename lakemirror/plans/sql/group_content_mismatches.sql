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
tagged AS (
  SELECT k.job_id, k.side, CASE k.group_column WHEN 'date' THEN strftime(r.date, '%Y-%m-%d') WHEN 'region' THEN r.region WHEN 'status' THEN r.status WHEN 'note' THEN r.note WHEN 'device_id' THEN CAST(r.device_id AS VARCHAR) WHEN 'row_id' THEN CAST(r.row_id AS VARCHAR) END AS group_value, r.row_id, r.date, r.device_id, r.region, r.reading, r.status, r.note
  FROM ksides k JOIN snap r USING (account, container, table_path)
  WHERE k.job_id IN (SELECT job_id FROM okjobs)),
counted AS (
  SELECT job_id, group_value, row_id, date, device_id, region, reading, status, note, count(*) FILTER (WHERE side = 'S') AS s, count(*) FILTER (WHERE side = 'D') AS d
  FROM tagged GROUP BY ALL)
SELECT job_id, group_value, CAST(sum(s) AS BIGINT) AS source_count, CAST(sum(d) AS BIGINT) AS destination_count,
       CAST(sum(greatest(s - d, 0)) AS BIGINT) AS source_only_rows, CAST(sum(greatest(d - s, 0)) AS BIGINT) AS destination_only_rows
FROM counted GROUP BY job_id, group_value
HAVING sum(greatest(s - d, 0)) > 0 OR sum(greatest(d - s, 0)) > 0
