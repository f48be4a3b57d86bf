WITH
rows AS (SELECT DISTINCT listing_id, account, container, root_path, rel_path, size_bytes, modified_at FROM file_listings),
ordered AS (
  SELECT account, container, root_path, listing_id,
         lag(listing_id) OVER (PARTITION BY account, container, root_path ORDER BY listed_at, listing_id) AS previous_listing_id
  FROM (SELECT DISTINCT account, container, root_path, listing_id, listed_at FROM file_listings)),
pairs AS (SELECT * FROM ordered WHERE previous_listing_id IS NOT NULL),
later AS (SELECT p.listing_id, p.previous_listing_id, p.account, p.container, p.root_path, r.rel_path, r.size_bytes, r.modified_at
          FROM pairs p JOIN rows r ON r.listing_id = p.listing_id),
earlier AS (SELECT p.listing_id, p.previous_listing_id, p.account, p.container, p.root_path, r.rel_path, r.size_bytes, r.modified_at
            FROM pairs p JOIN rows r ON r.listing_id = p.previous_listing_id)
SELECT coalesce(n.listing_id, o.listing_id) AS listing_id, coalesce(n.rel_path, o.rel_path) AS rel_path,
       coalesce(n.account, o.account) AS account, coalesce(n.container, o.container) AS container,
       coalesce(n.root_path, o.root_path) AS root_path,
       coalesce(n.previous_listing_id, o.previous_listing_id) AS previous_listing_id,
       CASE WHEN o.rel_path IS NULL THEN 'added' WHEN n.rel_path IS NULL THEN 'removed' ELSE 'changed' END AS change
FROM later n FULL OUTER JOIN earlier o ON n.listing_id = o.listing_id AND n.rel_path = o.rel_path
WHERE o.rel_path IS NULL OR n.rel_path IS NULL OR n.size_bytes <> o.size_bytes OR n.modified_at <> o.modified_at
