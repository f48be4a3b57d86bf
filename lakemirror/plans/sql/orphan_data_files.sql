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
listing_keys AS (SELECT DISTINCT account, container, root_path, listing_id, listed_at FROM file_listings),
current_ids AS (
  SELECT account, container, root_path, listing_id FROM listing_keys
  QUALIFY row_number() OVER (PARTITION BY account, container, root_path ORDER BY listed_at DESC, listing_id DESC) = 1),
cur AS (SELECT DISTINCT f.* FROM file_listings f JOIN current_ids USING (account, container, root_path, listing_id)),
removed AS (SELECT DISTINCT account, container, table_path, path FROM file_acts WHERE kind = 'remove')
SELECT c.account, c.container, c.root_path AS table_path, c.rel_path, c.size_bytes,
       CASE WHEN r.path IS NOT NULL THEN 'removed' ELSE 'uncommitted' END AS kind
FROM cur c
JOIN readable t ON t.account = c.account AND t.container = c.container AND t.table_path = c.root_path
LEFT JOIN live l ON l.account = c.account AND l.container = c.container AND l.table_path = c.root_path AND l.path = c.rel_path
LEFT JOIN removed r ON r.account = c.account AND r.container = c.container AND r.table_path = c.root_path AND r.path = c.rel_path
WHERE NOT starts_with(c.rel_path, '_delta_log/') AND l.path IS NULL
