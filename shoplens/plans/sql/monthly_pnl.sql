-- monthly ledger P&L with margin against the mean monthly margin
WITH o AS (SELECT DISTINCT order_id, order_date FROM shop_orders),
l AS (SELECT DISTINCT * FROM order_lines),
m AS (SELECT CAST(date_trunc('month', o.order_date) AS DATE) AS month, sum(l.quantity * l.unit_price) AS revenue,
             coalesce(sum(l.quantity * p.cogs), 0) AS cogs
      FROM l JOIN o USING (order_id) LEFT JOIN products p USING (product_id) GROUP BY 1),
k AS (SELECT *, revenue - cogs AS profit, 100 * (revenue - cogs) / nullif(revenue, 0) AS margin_pct FROM m)
SELECT month, revenue, cogs, profit, margin_pct, margin_pct - avg(margin_pct) OVER () AS margin_vs_mean FROM k
