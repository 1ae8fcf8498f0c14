-- per delivered training order: gross, cost, profit, units, products, discount, margin
WITH o AS (SELECT DISTINCT order_id FROM shop_orders
           WHERE order_status = 'delivered' AND order_date <= DATE '2021-12-31'),
     l AS (SELECT DISTINCT * FROM order_lines),
     x AS (SELECT l.*, l.quantity * l.unit_price AS g, l.quantity * p.cogs AS c
           FROM l JOIN o USING (order_id) JOIN products p USING (product_id))
SELECT order_id, sum(g) AS gross, sum(c) AS cogs, sum(g) - sum(c) AS profit,
       CAST(sum(quantity) AS BIGINT) AS units, count(DISTINCT product_id) AS n_products,
       sum(coalesce(discount_amount, 0)) AS discount,
       100 * (sum(g) - sum(c)) / nullif(sum(g), 0) AS margin_pct
FROM x GROUP BY order_id
