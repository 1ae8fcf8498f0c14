-- repeat buyers over registered customers and buyers, paid revenue per registered customer
WITH o AS (SELECT DISTINCT * FROM shop_orders),
per AS (SELECT customer_id, count(*) AS n FROM o GROUP BY customer_id),
b AS (SELECT count(*) AS buyers, count(*) FILTER (WHERE n > 1) AS repeat_buyers FROM per),
r AS (SELECT count(*) AS registered FROM customers),
p AS (SELECT sum(payment_value) AS paid_revenue FROM payments WHERE order_id IN (SELECT order_id FROM o))
SELECT r.registered, b.buyers, b.repeat_buyers, 100.0 * b.repeat_buyers / r.registered AS repeat_pct_registered,
       100.0 * b.repeat_buyers / b.buyers AS repeat_pct_buyers, p.paid_revenue, p.paid_revenue / r.registered AS clv
FROM r, b, p
