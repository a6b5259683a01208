WITH cp AS (
  SELECT * EXCLUDE (rn_) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY landed_at DESC, status ASC NULLS FIRST) AS rn_
    FROM shop_products) WHERE rn_ = 1
)
SELECT t.e.node.id AS variant_id, id AS product_id,
       CAST(coalesce(try_cast(t.e.node.price AS DECIMAL(20,6)), 0) AS DOUBLE) AS price,
       CASE WHEN t.e.node.compareAtPrice <> '' THEN CAST(coalesce(try_cast(t.e.node.compareAtPrice AS DECIMAL(20,6)), 0) AS DOUBLE) END AS compare_at,
       CAST(CAST(t.e.node.inventoryItem.measurement.weight.value AS DECIMAL(20,6)) AS DOUBLE) AS weight,
       coalesce(t.e.node.availableForSale, true) AS available
FROM cp, unnest(cp.variants.edges) AS t(e) WHERE t.e.node IS NOT NULL
