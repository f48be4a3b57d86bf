WITH
m AS (SELECT *, regexp_extract(message, '^\s*([0-9]+(?:\.[0-9]+)?) %, ([0-9]+(?:\.[0-9]+)?) Done, ([0-9]+(?:\.[0-9]+)?) Failed, ([0-9]+(?:\.[0-9]+)?) Pending, ([0-9]+(?:\.[0-9]+)?) Skipped, ([0-9]+(?:\.[0-9]+)?) Total, 2-sec Throughput \(Mb/s\): ([0-9]+(?:\.[0-9]+)?)\s*$', ['pct', 'done', 'failed', 'pending', 'skipped', 'total', 'mbps']) AS g
      FROM tool_log WHERE regexp_matches(message, '^\s*([0-9]+(?:\.[0-9]+)?) %, ([0-9]+(?:\.[0-9]+)?) Done, ([0-9]+(?:\.[0-9]+)?) Failed, ([0-9]+(?:\.[0-9]+)?) Pending, ([0-9]+(?:\.[0-9]+)?) Skipped, ([0-9]+(?:\.[0-9]+)?) Total, 2-sec Throughput \(Mb/s\): ([0-9]+(?:\.[0-9]+)?)\s*$'))
SELECT line_id, run_id, job_id, logged_at, CAST(g.pct AS DOUBLE) AS pct,
       CAST(CAST(g.done AS DECIMAL(38, 6)) AS BIGINT) AS done, CAST(CAST(g.failed AS DECIMAL(38, 6)) AS BIGINT) AS failed,
       CAST(CAST(g.pending AS DECIMAL(38, 6)) AS BIGINT) AS pending, CAST(CAST(g.skipped AS DECIMAL(38, 6)) AS BIGINT) AS skipped,
       CAST(CAST(g.total AS DECIMAL(38, 6)) AS BIGINT) AS total, CAST(g.mbps AS DOUBLE) AS mbps
FROM m
