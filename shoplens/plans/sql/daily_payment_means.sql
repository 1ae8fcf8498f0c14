-- mean payment value and instalments of each order date's payments
WITH o AS (SELECT DISTINCT order_id, order_date FROM shop_orders)
SELECT o.order_date, avg(p.payment_value) AS payment_value_mean, avg(p.installments) AS installments_mean
FROM payments p JOIN o USING (order_id)
GROUP BY o.order_date
