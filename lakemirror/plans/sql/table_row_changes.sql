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
versions AS (SELECT DISTINCT account, container, table_path, version FROM lines JOIN readable USING (account, container, table_path)),
as_of AS (
  SELECT v.account, v.container, v.table_path, v.version AS at_version, f.path, f.kind, f.size_bytes,
         row_number() OVER (PARTITION BY v.account, v.container, v.table_path, v.version, f.path ORDER BY f.version DESC, f.line_no DESC) AS rn
  FROM versions v JOIN file_acts f ON f.account = v.account AND f.container = v.container AND f.table_path = v.table_path AND f.version <= v.version),
counted AS (
  SELECT a.account, a.container, a.table_path, a.at_version, r.row_id, r.date, r.device_id, r.region, r.reading, r.status, r.note, count(*) AS n
  FROM as_of a JOIN table_rows r ON r.account = a.account AND r.container = a.container AND r.table_path = a.table_path AND r.file_path = a.path
  WHERE a.rn = 1 AND a.kind = 'add' GROUP BY ALL),
deltas AS (
  SELECT account, container, table_path, at_version AS version, row_id, date, device_id, region, reading, status, note, n FROM counted
  UNION ALL
  SELECT c.account, c.container, c.table_path, c.at_version + 1, row_id, date, device_id, region, reading, status, note, -n
  FROM counted c JOIN readable d USING (account, container, table_path) WHERE c.at_version < d.latest_version)
SELECT account, container, table_path, version, row_id, date, device_id, region, reading, status, note, CAST(sum(n) AS BIGINT) AS change
FROM deltas GROUP BY ALL HAVING sum(n) <> 0
