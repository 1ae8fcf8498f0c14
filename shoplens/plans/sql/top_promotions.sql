-- the ten campaigns with the most delivered revenue
WITH o AS (SELECT DISTINCT order_id FROM shop_orders WHERE order_status = 'delivered' AND order_date <= DATE '2021-12-31'),
l AS (SELECT DISTINCT * FROM order_lines),
g AS (SELECT m.promo_id, m.promo_name, sum(l.quantity * l.unit_price) AS revenue, CAST(sum(l.quantity) AS BIGINT) AS units,
             sum(coalesce(l.discount_amount, 0)) AS discount
      FROM l JOIN o USING (order_id) JOIN products p USING (product_id) JOIN promotions m ON m.promo_id = l.promo_id GROUP BY 1, 2),
r AS (SELECT CAST(row_number() OVER (ORDER BY revenue DESC, promo_id) AS INTEGER) AS rank, * FROM g)
SELECT rank, promo_id, promo_name, revenue, units, discount FROM r WHERE rank <= 10
