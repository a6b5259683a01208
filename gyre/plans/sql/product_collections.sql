WITH cp AS (
  SELECT * EXCLUDE (rn_) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY landed_at DESC, status ASC NULLS FIRST) AS rn_
    FROM shop_products) WHERE rn_ = 1
)
SELECT id AS product_id, CAST(t.i - 1 AS BIGINT) AS pos, coalesce(t.e.node.title, '') AS title
FROM cp, unnest(cp.collections.edges) WITH ORDINALITY AS t(e, i) WHERE t.e.node IS NOT NULL
