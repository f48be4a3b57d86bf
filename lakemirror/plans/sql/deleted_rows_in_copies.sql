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
  JOIN live l ON r.account = l.account AND r.container = l.container AND r.table_path = l.table_path AND r.file_path = l.path)
SELECT v.job_id, r.file_path,
       CASE WHEN any_value(d.latest_version) IS NOT NULL THEN any_value(l.path) IS NOT NULL END AS live,
       count(*) AS row_count
FROM vkj v
JOIN readable s ON s.account = v.source_account AND s.container = v.source_container AND s.table_path = v.source_directory
JOIN table_rows r ON r.account = v.destination_account AND r.container = v.destination_container AND r.table_path = v.destination_directory
LEFT JOIN readable d ON d.account = r.account AND d.container = r.container AND d.table_path = r.table_path
LEFT JOIN live l ON l.account = r.account AND l.container = r.container AND l.table_path = r.table_path AND l.path = r.file_path
WHERE NOT EXISTS (SELECT 1 FROM snap x WHERE x.account = v.source_account AND x.container = v.source_container
                  AND x.table_path = v.source_directory AND x.row_id = r.row_id)
GROUP BY v.job_id, r.file_path
