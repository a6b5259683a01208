WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY landed_at DESC, displayFinancialStatus ASC NULLS FIRST,
                               processedAt ASC NULLS FIRST) AS rn
  FROM shop_orders
), agg AS (
  SELECT id, count(*) AS n_rows, count(DISTINCT landed_at) AS n_versions,
         count(DISTINCT displayFinancialStatus) > 1 AS status_changed, min(landed_at) AS first_landed_at
  FROM shop_orders GROUP BY id
)
SELECT r.id AS order_id, r.displayFinancialStatus AS status, r.processedAt AS processed_at,
       CAST(strftime(agg.first_landed_at, '%Y-%m-%d %H:%M:%S') AS VARCHAR) AS first_landed_at,
       CAST(strftime(r.landed_at, '%Y-%m-%d %H:%M:%S') AS VARCHAR) AS landed_at,
       CAST(agg.n_rows AS BIGINT) AS n_rows, CAST(agg.n_versions AS BIGINT) AS n_versions, agg.status_changed
FROM r JOIN agg USING (id) WHERE rn = 1
