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
commit_infos AS (SELECT account, container, table_path, version, line_no, file_modified_at, j->'commitInfo' AS c FROM acts WHERE kind = 'commitInfo'),
hist AS (
  SELECT account, container, table_path, version,
         c->>'operation' AS operation,
         CASE WHEN (c->'operationParameters') IS NULL THEN NULL ELSE list_sort(list_transform(json_keys((c->'operationParameters')), lambda k: {'key': k, 'value': (c->'operationParameters')->>k})) END AS operationParameters,
         CASE WHEN (c->'operationMetrics') IS NULL THEN NULL ELSE list_sort(list_transform(json_keys((c->'operationMetrics')), lambda k: {'key': k, 'value': (c->'operationMetrics')->>k})) END AS operationMetrics,
         list_sort(list_transform(list_filter(json_keys(c), lambda k: k NOT IN ('timestamp', 'operation', 'operationParameters', 'operationMetrics')), lambda k: {'key': k, 'value': c->>k})) AS extra
  FROM commit_infos ),
pairs AS (
  SELECT v.job_id, s.latest_version AS source_latest_version, d.latest_version AS destination_latest_version,
         v.source_account, v.source_container, v.source_directory, v.destination_account, v.destination_container, v.destination_directory
  FROM vkj v
  JOIN tstate s ON s.account = v.source_account AND s.container = v.source_container AND s.table_path = v.source_directory
  JOIN tstate d ON d.account = v.destination_account AND d.container = v.destination_container AND d.table_path = v.destination_directory),
equal_versions AS (
  SELECT p.job_id, a.version
  FROM pairs p
  JOIN hist a ON a.account = p.source_account AND a.container = p.source_container AND a.table_path = p.source_directory
  JOIN hist b ON b.account = p.destination_account AND b.container = p.destination_container AND b.table_path = p.destination_directory
   AND b.version = a.version
  WHERE a.operation IS NOT DISTINCT FROM b.operation AND a.operationParameters IS NOT DISTINCT FROM b.operationParameters
    AND a.operationMetrics IS NOT DISTINCT FROM b.operationMetrics AND a.extra IS NOT DISTINCT FROM b.extra),
first_bad AS (
  SELECT p.job_id, min(c.v) AS bad
  FROM pairs p, range(0, greatest(p.source_latest_version, p.destination_latest_version) + 2) AS c(v)
  WHERE NOT EXISTS (SELECT 1 FROM equal_versions e WHERE e.job_id = p.job_id AND e.version = c.v)
  GROUP BY p.job_id),
okjobs AS (
  SELECT v.*, f.bad - 1 AS resume_after FROM vkj v JOIN first_bad f USING (job_id)
  JOIN readable s ON s.account = v.source_account AND s.container = v.source_container AND s.table_path = v.source_directory
  JOIN readable d ON d.account = v.destination_account AND d.container = v.destination_container AND d.table_path = v.destination_directory),
base_files AS (
  SELECT o.job_id, f.* FROM okjobs o
  JOIN file_acts f ON f.account = o.source_account AND f.container = o.source_container AND f.table_path = o.source_directory AND f.version <= o.resume_after
  QUALIFY row_number() OVER (PARTITION BY o.job_id, f.path ORDER BY f.version DESC, f.line_no DESC) = 1),
sides AS (
  SELECT o.job_id, 's' AS side, l.account, l.container, l.table_path, l.path FROM okjobs o
  JOIN live l ON l.account = o.source_account AND l.container = o.source_container AND l.table_path = o.source_directory
  UNION ALL
  SELECT o.job_id, 'c', l.account, l.container, l.table_path, l.path FROM okjobs o
  JOIN live l ON l.account = o.destination_account AND l.container = o.destination_container AND l.table_path = o.destination_directory
  UNION ALL
  SELECT job_id, 'b', account, container, table_path, path FROM base_files WHERE kind = 'add'),
stored AS (
  SELECT x.job_id, x.side, r.row_id, r.date, r.device_id, r.region, r.reading, r.status, r.note, count(*) AS n
  FROM sides x JOIN table_rows r ON r.account = x.account AND r.container = x.container AND r.table_path = x.table_path AND r.file_path = x.path
  GROUP BY ALL),
-- One text per row_id and side, equal only where the rows and their repeats are.
states AS (
  SELECT job_id, row_id, coalesce(string_agg(t, '|' ORDER BY t) FILTER (WHERE side = 's'), '') AS s,
         coalesce(string_agg(t, '|' ORDER BY t) FILTER (WHERE side = 'c'), '') AS c,
         coalesce(string_agg(t, '|' ORDER BY t) FILTER (WHERE side = 'b'), '') AS b
  FROM (SELECT job_id, row_id, side, CAST(row(date, device_id, region, reading, status, note, n) AS VARCHAR) AS t FROM stored) GROUP BY ALL),
chosen AS (
  SELECT job_id, row_id, CASE WHEN s <> b AND s <> c AND c = b THEN 's' ELSE 'c' END AS side, s <> b AND s <> c AND c <> b AS conflict FROM states)
SELECT job_id, row_id, date, device_id, region, reading, status, note, conflict
FROM (SELECT t.*, c.conflict, unnest(range(t.n)) AS i FROM stored t JOIN chosen c USING (job_id, row_id, side))
