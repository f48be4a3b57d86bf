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
commit_infos AS (SELECT account, container, table_path, version, line_no, file_modified_at, j->'commitInfo' AS c FROM acts WHERE kind = 'commitInfo'),
hist AS (
  SELECT account, container, table_path, version,
         file_modified_at AS timestamp, c->>'operation' AS operation,
         CASE WHEN (c->'operationParameters') IS NULL THEN NULL ELSE map_from_entries(list_transform(json_keys((c->'operationParameters')), lambda k: {'key': k, 'value': (c->'operationParameters')->>k})) END AS operationParameters,
         CASE WHEN (c->'operationMetrics') IS NULL THEN NULL ELSE map_from_entries(list_transform(json_keys((c->'operationMetrics')), lambda k: {'key': k, 'value': (c->'operationMetrics')->>k})) END AS operationMetrics,
         map_from_entries(list_transform(list_filter(json_keys(c), lambda k: k NOT IN ('timestamp', 'operation', 'operationParameters', 'operationMetrics')), lambda k: {'key': k, 'value': c->>k})) AS extra
  FROM commit_infos JOIN readable USING (account, container, table_path)),
added AS (SELECT DISTINCT account, container, table_path, version, path FROM file_acts WHERE kind = 'add'),
added_rows AS (
  SELECT a.account, a.container, a.table_path, a.version, count(*) AS n
  FROM added a JOIN table_rows r ON r.account = a.account AND r.container = a.container AND r.table_path = a.table_path AND r.file_path = a.path
  GROUP BY ALL)
SELECT h.account, h.container, h.table_path, h.version, h.operation,
       TRY_CAST(h.operationMetrics['numOutputRows'] AS BIGINT) AS metric_rows,
       coalesce(a.n, 0) AS file_rows,
       TRY_CAST(h.operationMetrics['numOutputRows'] AS BIGINT) = coalesce(a.n, 0) AS agrees
FROM hist h LEFT JOIN added_rows a USING (account, container, table_path, version)
WHERE h.operationMetrics['numOutputRows'] IS NOT NULL
