SELECT customer.id AS customer_id, CAST(count(DISTINCT id) AS BIGINT) AS n_orders
FROM shop_orders WHERE customer.id IN (SELECT id FROM shop_customers)
GROUP BY 1
