-- monthly orders, paid revenue and order value over all orders
WITH o AS (SELECT DISTINCT order_id, order_date FROM shop_orders),
p AS (SELECT order_id, sum(payment_value) AS paid FROM payments GROUP BY order_id)
SELECT CAST(date_trunc('month', o.order_date) AS DATE) AS month, count(*) AS n_orders,
       coalesce(sum(p.paid), 0) AS paid_revenue, coalesce(sum(p.paid), 0) / count(*) AS aov
FROM o LEFT JOIN p USING (order_id) GROUP BY 1
