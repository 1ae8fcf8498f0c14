-- products by delivered revenue with cumulative share and the 80 percent core
WITH o AS (SELECT DISTINCT order_id FROM shop_orders WHERE order_status = 'delivered' AND order_date <= DATE '2021-12-31'),
l AS (SELECT DISTINCT * FROM order_lines),
g AS (SELECT l.product_id, sum(l.quantity * l.unit_price) AS revenue
      FROM l JOIN o USING (order_id) JOIN products p USING (product_id) GROUP BY 1),
r AS (SELECT product_id, revenue, row_number() OVER (ORDER BY revenue DESC, product_id) AS rank,
             100 * sum(revenue) OVER (ORDER BY revenue DESC, product_id ROWS UNBOUNDED PRECEDING) / sum(revenue) OVER () AS cum_share_pct
      FROM g)
SELECT *, cum_share_pct <= 80 AS in_core FROM r
