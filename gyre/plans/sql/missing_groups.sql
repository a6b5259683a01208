WITH cp AS (
  SELECT * EXCLUDE (rn_) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY landed_at DESC, status ASC NULLS FIRST) AS rn_
    FROM shop_products) WHERE rn_ = 1 AND status = 'ACTIVE'
), gifts AS (
  SELECT 'gid://shopify/Product/' || product_id AS gid FROM gift_products
), p AS (
  SELECT g.gid IS NOT NULL AS is_gift, regexp_replace(productType, '^\s+|\s+$', '', 'g') AS ptype
  FROM cp LEFT JOIN gifts g ON g.gid = cp.id
), needed AS (
  SELECT CASE WHEN is_gift THEN 'Donation'
              WHEN ptype IN ('Merch', 'Apparel', 'T-Shirt') THEN 'Merch'
              WHEN ptype IN ('Devices', 'Services', 'Education', 'Gift Cards') THEN ptype
              WHEN coalesce(ptype, '') <> '' THEN ptype ELSE 'Products' END AS item_group,
         false AS from_config
  FROM p
  UNION ALL
  SELECT g, true FROM (VALUES ('Merch'), ('Devices'), ('Services'), ('Education'), ('Gift Cards'), ('Products'), ('Donation')) AS t(g)
)
SELECT item_group, bool_or(from_config) AS from_config
FROM needed
WHERE item_group NOT IN (SELECT item_group FROM erp_items WHERE item_group IS NOT NULL)
GROUP BY item_group
