WITH
listing_keys AS (SELECT DISTINCT account, container, root_path, listing_id, listed_at FROM file_listings),
current_ids AS (
  SELECT account, container, root_path, listing_id FROM listing_keys
  QUALIFY row_number() OVER (PARTITION BY account, container, root_path ORDER BY listed_at DESC, listing_id DESC) = 1),
cur AS (SELECT DISTINCT f.* FROM file_listings f JOIN current_ids USING (account, container, root_path, listing_id)),
files AS (SELECT account, container, root_path, rel_path, size_bytes, string_split(rel_path, '/') AS parts FROM cur),
dirs AS (
  SELECT account, container, root_path, size_bytes, d AS depth,
         CASE WHEN d = 0 THEN '' ELSE array_to_string(parts[1:d], '/') END AS dir_path
  FROM files, range(0, len(parts)) AS t(d))
SELECT account, container, root_path, dir_path, CAST(depth AS INTEGER) AS depth, count(*) AS files,
       CAST(sum(size_bytes) AS BIGINT) AS bytes
FROM dirs GROUP BY account, container, root_path, dir_path, depth
