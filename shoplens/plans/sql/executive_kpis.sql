-- one-row executive summary
WITH o AS (SELECT DISTINCT * FROM shop_orders),
per AS (SELECT customer_id, count(*) AS n FROM o GROUP BY 1),
l AS (SELECT DISTINCT * FROM order_lines),
led AS (SELECT o.order_date, sum(l.quantity * l.unit_price) AS revenue, coalesce(sum(l.quantity * p.cogs), 0) AS cogs
        FROM l JOIN o USING (order_id) LEFT JOIN products p USING (product_id) GROUP BY 1),
dd AS (SELECT delivery_date - ship_date AS d FROM shipments WHERE delivery_date IS NOT NULL AND ship_date IS NOT NULL),
k AS (SELECT (SELECT sum(payment_value) FROM payments) AS paid_revenue, (SELECT count(*) FROM o) AS n_orders,
             (SELECT count(*) FROM per) AS n_buyers,
             (SELECT avg(100 * (revenue - cogs) / revenue) FROM led WHERE revenue <> 0) AS mean_daily_margin_pct,
             (SELECT count(*) FROM order_returns) AS n_returns,
             (SELECT avg(d) FROM dd) AS mean_delivery_days, (SELECT quantile_cont(d, 0.5) FROM dd) AS median_delivery_days,
             (SELECT count(*) FILTER (WHERE n > 1) FROM per) AS repeaters)
SELECT paid_revenue, n_orders, n_buyers, paid_revenue / n_orders AS aov, mean_daily_margin_pct,
       100.0 * n_returns / n_orders AS return_rate_pct, mean_delivery_days, median_delivery_days,
       100.0 * repeaters / n_buyers AS repeat_rate_pct
FROM k
