WITH r AS (
  SELECT id AS order_id, landed_at, processedAt, displayFinancialStatus,
         len(list_filter(coalesce(lineItems.edges, []),
             lambda e: e.node.discountedTotalSet.shopMoney IS NULL
                       OR try_cast(e.node.discountedTotalSet.shopMoney.amount AS DECIMAL(20,6)) IS NULL)) AS n_bad
  FROM shop_orders
)
SELECT order_id, CAST(strftime(landed_at, '%Y-%m-%d %H:%M:%S') AS VARCHAR) AS landed_at, 'no_processed_at' AS reason, CAST(0 AS BIGINT) AS n_lines
FROM r WHERE processedAt IS NULL
UNION ALL
SELECT order_id, CAST(strftime(landed_at, '%Y-%m-%d %H:%M:%S') AS VARCHAR), 'bad_timestamp', CAST(0 AS BIGINT)
FROM r WHERE processedAt IS NOT NULL
  AND NOT regexp_full_match(processedAt, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})?')
UNION ALL
SELECT order_id, CAST(strftime(landed_at, '%Y-%m-%d %H:%M:%S') AS VARCHAR), 'bad_amount', CAST(n_bad AS BIGINT)
FROM r WHERE n_bad > 0
UNION ALL
SELECT order_id, CAST(strftime(landed_at, '%Y-%m-%d %H:%M:%S') AS VARCHAR), 'no_status', CAST(0 AS BIGINT)
FROM r WHERE displayFinancialStatus IS NULL
