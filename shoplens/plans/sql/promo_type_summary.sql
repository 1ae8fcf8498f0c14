-- delivered promoted lines per promotion type with discount depth
WITH o AS (SELECT DISTINCT order_id FROM shop_orders WHERE order_status = 'delivered' AND order_date <= DATE '2021-12-31'),
l AS (SELECT DISTINCT * FROM order_lines),
x AS (SELECT m.promo_type, l.quantity, l.quantity * l.unit_price AS g, coalesce(l.discount_amount, 0) AS d,
             l.quantity * l.unit_price - l.quantity * p.cogs AS pr
      FROM l JOIN o USING (order_id) JOIN products p USING (product_id) JOIN promotions m ON m.promo_id = l.promo_id),
s AS (SELECT promo_type, count(*) AS n_lines, CAST(sum(quantity) AS BIGINT) AS units, sum(g) AS revenue, sum(d) AS discount_sum,
             avg(d) AS discount_mean, sum(pr) AS profit FROM x GROUP BY 1)
SELECT *, 100 * discount_sum / nullif(revenue + discount_sum, 0) AS discount_depth_pct FROM s
