-- delivered lines with and without a promotion
WITH o AS (SELECT DISTINCT order_id FROM shop_orders WHERE order_status = 'delivered' AND order_date <= DATE '2021-12-31'),
l AS (SELECT DISTINCT * FROM order_lines),
x AS (SELECT l.*, l.quantity * l.unit_price AS g, l.quantity * l.unit_price - l.quantity * p.cogs AS pr
      FROM l JOIN o USING (order_id) JOIN products p USING (product_id))
SELECT promo_id IS NOT NULL AS has_promo, count(*) AS n_lines, CAST(sum(quantity) AS BIGINT) AS units, sum(g) AS revenue,
       avg(g) AS mean_revenue, sum(coalesce(discount_amount, 0)) AS discount, sum(pr) AS profit,
       count(*) FILTER (WHERE promo_id IS NOT NULL AND promo_id_2 IS NOT NULL) AS two_promo_lines
FROM x GROUP BY 1
