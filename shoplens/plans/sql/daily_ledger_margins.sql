-- daily ledger of all orders with profit, margin and month
WITH o AS (SELECT DISTINCT order_id, order_date FROM shop_orders),
l AS (SELECT DISTINCT * FROM order_lines),
led AS (SELECT o.order_date AS date, sum(l.quantity * l.unit_price) AS revenue, coalesce(sum(l.quantity * p.cogs), 0) AS cogs
        FROM l JOIN o USING (order_id) LEFT JOIN products p USING (product_id) GROUP BY 1)
SELECT date, revenue, cogs, revenue - cogs AS profit, (revenue - cogs) / nullif(revenue, 0) AS margin,
       CAST(date_trunc('month', date) AS DATE) AS month
FROM led
