WITH
versions AS (SELECT DISTINCT account, container, table_path, version FROM delta_log),
expected AS (SELECT account, container, table_path, v AS version FROM (SELECT account, container, table_path, max(version) AS latest FROM versions GROUP BY ALL), range(0, latest + 1) AS t(v))
SELECT e.account, e.container, e.table_path, e.version AS missing_version
FROM expected e ANTI JOIN versions v USING (account, container, table_path, version)
