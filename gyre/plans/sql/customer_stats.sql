WITH cc AS (
  SELECT * EXCLUDE (rn_) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY landed_at DESC, state ASC NULLS FIRST) AS rn_
    FROM shop_customers) WHERE rn_ = 1
), scope AS (
  SELECT cc.*, id IN (SELECT shopify_customer_id FROM erp_customers WHERE shopify_customer_id IS NOT NULL) AS existing,
         defaultAddress IS NOT NULL AND coalesce(regexp_replace(defaultAddress.address1, '^\s+|\s+$', '', 'g'), '') <> '' AS has_address
  FROM cc WHERE id IN (SELECT customer.id FROM shop_orders WHERE customer.id IS NOT NULL)
)
SELECT 'seen' AS action, CAST(count(*) AS BIGINT) AS n FROM scope
UNION ALL SELECT 'skipped_existing', CAST(count(*) FILTER (WHERE existing) AS BIGINT) FROM scope
UNION ALL SELECT 'created', CAST(count(*) FILTER (WHERE NOT existing) AS BIGINT) FROM scope
UNION ALL SELECT 'address_created', CAST(count(*) FILTER (WHERE NOT existing AND has_address) AS BIGINT) FROM scope
