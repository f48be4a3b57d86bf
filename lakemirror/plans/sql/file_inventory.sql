WITH
listing_keys AS (SELECT DISTINCT account, container, root_path, listing_id, listed_at FROM file_listings),
current_ids AS (
  SELECT account, container, root_path, listing_id FROM listing_keys
  QUALIFY row_number() OVER (PARTITION BY account, container, root_path ORDER BY listed_at DESC, listing_id DESC) = 1),
cur AS (SELECT DISTINCT f.* FROM file_listings f JOIN current_ids USING (account, container, root_path, listing_id))
SELECT account, container, root_path, rel_path, size_bytes, modified_at, content_md5 FROM cur
