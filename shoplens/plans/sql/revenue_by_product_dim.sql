-- delivered revenue, units, orders, price, profit, share and margin per category and segment
WITH o AS (SELECT DISTINCT order_id FROM shop_orders WHERE order_status = 'delivered' AND order_date <= DATE '2021-12-31'),
l AS (SELECT DISTINCT * FROM order_lines),
x AS (SELECT l.order_id, l.quantity, l.unit_price, l.quantity * l.unit_price AS g,
             l.quantity * l.unit_price - l.quantity * p.cogs AS pr, p.category, p.segment
      FROM l JOIN o USING (order_id) JOIN products p USING (product_id)),
v AS (SELECT 'category' AS dimension, category AS value, * EXCLUDE (category, segment) FROM x
      UNION ALL SELECT 'segment', segment, * EXCLUDE (category, segment) FROM x),
s AS (SELECT dimension, value, sum(g) AS revenue, CAST(sum(quantity) AS BIGINT) AS units, count(DISTINCT order_id) AS n_orders,
             avg(unit_price) AS mean_unit_price, sum(pr) AS profit FROM v GROUP BY ALL)
SELECT *, 100 * revenue / sum(revenue) OVER (PARTITION BY dimension) AS share_pct, 100 * profit / nullif(revenue, 0) AS margin_pct
FROM s
