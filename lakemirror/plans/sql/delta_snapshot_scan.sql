WITH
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
SELECT account, container, table_path, file_path, row_id, date, device_id, region, reading, status, note FROM snap
