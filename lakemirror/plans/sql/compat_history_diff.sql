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
ksides AS (
  SELECT job_id, 'S' AS side, source_account AS account, source_container AS container, source_directory AS table_path, group_column FROM vkj
  UNION ALL
  SELECT job_id, 'D', destination_account, destination_container, destination_directory, group_column FROM vkj),
okjobs AS (
  SELECT v.* FROM vkj v
  JOIN readable s ON s.account = v.source_account AND s.container = v.source_container AND s.table_path = v.source_directory
  JOIN readable d ON d.account = v.destination_account AND d.container = v.destination_container AND d.table_path = v.destination_directory),
commit_infos AS (SELECT account, container, table_path, version, line_no, file_modified_at, j->'commitInfo' AS c FROM acts WHERE kind = 'commitInfo'),
hist AS (
  SELECT account, container, table_path, version,
         c->>'operation' AS operation,
         CASE WHEN (c->'operationParameters') IS NULL THEN NULL ELSE list_transform(json_keys((c->'operationParameters')), lambda k: {'key': k, 'value': (c->'operationParameters')->>k}) END AS operationParameters,
         CASE WHEN (c->'operationMetrics') IS NULL THEN NULL ELSE list_transform(json_keys((c->'operationMetrics')), lambda k: {'key': k, 'value': (c->'operationMetrics')->>k}) END AS operationMetrics,
         list_transform(list_filter(json_keys(c), lambda k: k NOT IN ('timestamp', 'operation', 'operationParameters', 'operationMetrics')), lambda k: {'key': k, 'value': c->>k}) AS extra
  FROM commit_infos JOIN readable USING (account, container, table_path)),
job_hist AS (
  SELECT k.job_id, k.side, h.version, h.operation, h.operationParameters, h.operationMetrics, h.extra
  FROM ksides k JOIN hist h USING (account, container, table_path)
  WHERE k.job_id IN (SELECT job_id FROM okjobs))
SELECT job_id, version, operation, operationParameters, operationMetrics, extra FROM job_hist WHERE side = 'S'
EXCEPT
SELECT job_id, version, operation, operationParameters, operationMetrics, extra FROM job_hist WHERE side = 'D'
