WITH cp AS (
  SELECT * EXCLUDE (rn_) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY landed_at DESC, status ASC NULLS FIRST) AS rn_
    FROM shop_products) WHERE rn_ = 1 AND status = 'ACTIVE'
), gifts AS (
  SELECT 'gid://shopify/Product/' || product_id AS gid FROM gift_products
), p AS (
  SELECT cp.*, g.gid IS NOT NULL AS is_gift,
         regexp_replace(productType, '^\s+|\s+$', '', 'g') AS ptype,
         list_filter(coalesce(images.edges, []), lambda e: e.node IS NOT NULL)[1].node AS img
  FROM cp LEFT JOIN gifts g ON g.gid = cp.id
), c AS (
  SELECT *,
         coalesce(nullif(regexp_replace(regexp_replace(lower(regexp_replace(coalesce(coalesce(nullif(handle, ''), nullif(regexp_extract(id, '([0-9]+)$', 1), ''), title), ''), '^\s+|\s+$', '', 'g')), '[^a-z0-9]+', '-', 'g'), '^-+|-+$', '', 'g'), ''), 'item') AS code
  FROM p
)
SELECT id AS product_id, code AS item_code,
       coalesce(nullif(regexp_replace(regexp_replace(lower(regexp_replace(coalesce(coalesce(nullif(handle, ''), code), ''), '^\s+|\s+$', '', 'g')), '[^a-z0-9]+', '-', 'g'), '^-+|-+$', '', 'g'), ''), 'item') AS route,
       coalesce(img.url, '') AS image,
       coalesce(nullif(regexp_replace(img.altText, '^\s+|\s+$', '', 'g'), ''), title) AS image_alt,
       status <> 'ARCHIVED' AS published,
       CASE WHEN is_gift THEN 'Donation'
            WHEN ptype IN ('Merch', 'Apparel', 'T-Shirt') THEN 'Merch'
            WHEN ptype IN ('Devices', 'Services', 'Education', 'Gift Cards') THEN ptype
            WHEN coalesce(ptype, '') <> '' THEN ptype ELSE 'Products' END AS item_group
FROM c
