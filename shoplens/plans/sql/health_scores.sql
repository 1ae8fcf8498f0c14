-- five business health scores from the executive KPIs
WITH o AS (SELECT DISTINCT * FROM shop_orders),
per AS (SELECT customer_id, count(*) AS n FROM o GROUP BY 1),
l AS (SELECT DISTINCT * FROM order_lines),
led AS (SELECT o.order_date, sum(l.quantity * l.unit_price) AS revenue, coalesce(sum(l.quantity * p.cogs), 0) AS cogs
        FROM l JOIN o USING (order_id) LEFT JOIN products p USING (product_id) GROUP BY 1),
k AS (SELECT (SELECT sum(payment_value) FROM payments) AS paid,
             (SELECT avg(100 * (revenue - cogs) / revenue) FROM led WHERE revenue <> 0) AS margin,
             (SELECT 100.0 * count(*) FILTER (WHERE n > 1) / count(*) FROM per) AS repeat_rate,
             (SELECT 100.0 * count(*) FROM order_returns) / (SELECT count(*) FROM o) AS return_rate,
             (SELECT avg(delivery_date - ship_date) FROM shipments) AS delivery)
SELECT 'revenue' AS dimension, least(100, paid / 100000000) AS score FROM k
UNION ALL SELECT 'margin', margin FROM k
UNION ALL SELECT 'retention', least(100, 3 * repeat_rate) FROM k
UNION ALL SELECT 'returns', greatest(0, 100 - 5 * return_rate) FROM k
UNION ALL SELECT 'delivery', greatest(0, 100 - 10 * (delivery - 3)) FROM k
