WITH
rows AS (SELECT DISTINCT * FROM file_listings),
latest_listing AS (
  SELECT account, container, root_path, listing_id FROM (SELECT DISTINCT account, container, root_path, listing_id, listed_at FROM file_listings)
  QUALIFY row_number() OVER (PARTITION BY account, container, root_path ORDER BY listed_at DESC, listing_id DESC) = 1),
per_file AS (
  SELECT *, row_number() OVER (PARTITION BY account, container, root_path, rel_path ORDER BY listed_at DESC, listing_id DESC) AS rn,
         min(listed_at) OVER (PARTITION BY account, container, root_path, rel_path) AS first_seen_at,
         max(listed_at) OVER (PARTITION BY account, container, root_path, rel_path) AS last_seen_at
  FROM rows)
SELECT p.account, p.container, p.root_path, p.rel_path, p.size_bytes, p.modified_at, p.content_md5,
       p.first_seen_at, p.last_seen_at, p.listing_id <> l.listing_id AS deleted
FROM per_file p JOIN latest_listing l USING (account, container, root_path)
WHERE p.rn = 1
