-- daily ledger of all orders with gross profit and the loss-day flag
WITH o AS (SELECT DISTINCT order_id, order_date FROM shop_orders),
     l AS (SELECT DISTINCT * FROM order_lines),
     d AS (SELECT o.order_date AS date, sum(l.quantity * l.unit_price) AS revenue,
                  coalesce(sum(l.quantity * p.cogs), 0) AS cogs
           FROM l JOIN o USING (order_id) LEFT JOIN products p USING (product_id)
           GROUP BY o.order_date)
SELECT date, revenue, cogs, revenue - cogs AS gross_profit,
       CASE WHEN revenue - cogs < 0 THEN 1 ELSE 0 END AS is_loss_leader_day
FROM d
