-- per category over all orders: net revenue, units, mean line margin, products, share
WITH l AS (SELECT DISTINCT * FROM order_lines),
x AS (SELECT p.category, l.product_id, l.quantity, l.quantity * l.unit_price - coalesce(l.discount_amount, 0) AS r,
             l.quantity * l.unit_price - coalesce(l.discount_amount, 0) - l.quantity * p.cogs AS pr
      FROM l JOIN products p USING (product_id)),
g AS (SELECT category, sum(r) AS net_revenue, CAST(sum(quantity) AS BIGINT) AS units,
             avg(CASE WHEN r <> 0 THEN 100 * pr / r END) AS mean_line_margin_pct, count(DISTINCT product_id) AS n_products
      FROM x GROUP BY 1)
SELECT *, 100 * net_revenue / sum(net_revenue) OVER () AS share_pct FROM g
