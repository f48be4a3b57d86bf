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
versions AS (SELECT DISTINCT account, container, table_path, version FROM lines JOIN readable USING (account, container, table_path)),
as_of AS (
  SELECT v.account, v.container, v.table_path, v.version AS at_version, f.path, f.kind, f.size_bytes,
         row_number() OVER (PARTITION BY v.account, v.container, v.table_path, v.version, f.path ORDER BY f.version DESC, f.line_no DESC) AS rn
  FROM versions v JOIN file_acts f ON f.account = v.account AND f.container = v.container AND f.table_path = v.table_path AND f.version <= v.version)
SELECT v.account, v.container, v.table_path, v.version,
       count(a.path) AS live_files, CAST(coalesce(sum(a.size_bytes), 0) AS BIGINT) AS live_bytes
FROM versions v LEFT JOIN (SELECT * FROM as_of WHERE rn = 1 AND kind = 'add') a
  ON a.account = v.account AND a.container = v.container AND a.table_path = v.table_path AND a.at_version = v.version
GROUP BY v.account, v.container, v.table_path, v.version
