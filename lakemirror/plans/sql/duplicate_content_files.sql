WITH
listing_keys AS (SELECT DISTINCT account, container, root_path, listing_id, listed_at FROM file_listings),
current_ids AS (
  SELECT account, container, root_path, listing_id FROM listing_keys
  QUALIFY row_number() OVER (PARTITION BY account, container, root_path ORDER BY listed_at DESC, listing_id DESC) = 1),
cur AS (SELECT DISTINCT f.* FROM file_listings f JOIN current_ids USING (account, container, root_path, listing_id)),
paths AS (SELECT DISTINCT account, container, root_path, rel_path, lower(content_md5) AS content_md5, size_bytes FROM cur WHERE content_md5 IS NOT NULL)
SELECT * FROM (
  SELECT account, container, root_path, rel_path, content_md5, size_bytes,
         count(*) OVER (PARTITION BY account, container, root_path, content_md5, size_bytes) AS copies
  FROM paths)
WHERE copies >= 2
