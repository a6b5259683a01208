WITH cp AS (
  SELECT * EXCLUDE (rn_) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY landed_at DESC, status ASC NULLS FIRST) AS rn_
    FROM shop_products) WHERE rn_ = 1 AND status = 'ACTIVE'
), gifts AS (
  SELECT 'gid://shopify/Product/' || product_id AS gid FROM gift_products
), p AS (
  SELECT cp.*, g.gid IS NOT NULL AS is_gift,
         len(list_filter(coalesce(variants.edges, []), lambda e: e.node IS NOT NULL)) AS n_var,
         list_filter(list_transform(coalesce(options, []), lambda o: coalesce(o.name, '')), lambda n: n <> 'Title') AS real_options,
         regexp_replace(productType, '^\s+|\s+$', '', 'g') AS ptype
  FROM cp LEFT JOIN gifts g ON g.gid = cp.id
), c AS (
  SELECT *,
         coalesce(nullif(regexp_replace(regexp_replace(lower(regexp_replace(coalesce(coalesce(nullif(handle, ''), nullif(regexp_extract(id, '([0-9]+)$', 1), ''), title), ''), '^\s+|\s+$', '', 'g')), '[^a-z0-9]+', '-', 'g'), '^-+|-+$', '', 'g'), ''), 'item') AS code,
         CASE WHEN is_gift THEN 'Donation'
              WHEN ptype IN ('Merch', 'Apparel', 'T-Shirt') THEN 'Merch'
              WHEN ptype IN ('Devices', 'Services', 'Education', 'Gift Cards') THEN ptype
              WHEN coalesce(ptype, '') <> '' THEN ptype ELSE 'Products' END AS item_group
  FROM p WHERE n_var > 1 AND len(real_options) > 0
), v AS (
  SELECT c.*, e.node AS n, regexp_replace(coalesce(e.node.sku, ''), '^\s+|\s+$', '', 'g') AS tsku
  FROM c, unnest(c.variants.edges) AS t(e) WHERE e.node IS NOT NULL
)
SELECT n.id AS variant_id, id AS product_id,
       code || '-' || CASE WHEN tsku <> ''
                           THEN coalesce(nullif(regexp_replace(regexp_replace(lower(tsku), '[^a-z0-9]+', '-', 'g'), '^-+|-+$', '', 'g'), ''), 'item')
                           ELSE regexp_extract(n.id, '([0-9]+)$', 1) END AS item_code,
       code AS variant_of,
       CASE WHEN n.title IS NULL OR n.title = '' OR n.title = 'Default Title' THEN title
            ELSE title || ' - ' || n.title END AS item_name,
       list_transform(list_filter(coalesce(n.selectedOptions, []), lambda o: coalesce(o.name, '') <> 'Title'),
         lambda o: coalesce(o.name, '') || '=' ||
           CASE WHEN regexp_replace(coalesce(o.value, ''), '^\s+|\s+$', '', 'g') = '' THEN ''
                WHEN regexp_replace(coalesce(o.value, ''), '^\s+|\s+$', '', 'g') = upper(regexp_replace(coalesce(o.value, ''), '^\s+|\s+$', '', 'g'))
                  THEN regexp_replace(coalesce(o.value, ''), '^\s+|\s+$', '', 'g')
                ELSE array_to_string(list_transform(regexp_extract_all(lower(regexp_replace(coalesce(o.value, ''), '^\s+|\s+$', '', 'g')), '\p{L}+|[^\p{L}]+'),
                       lambda r: CASE WHEN regexp_matches(r, '^\p{L}') THEN upper(r[1]) || r[2:] ELSE r END), '')
           END) AS attributes,
       item_group,
       status = 'ARCHIVED' AS disabled,
       tsku AS sku,
       regexp_replace(coalesce(n.barcode, ''), '^\s+|\s+$', '', 'g') AS barcode
FROM v
