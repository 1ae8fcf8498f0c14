-- monthly share of orders cancelled and returned
WITH o AS (SELECT DISTINCT * FROM shop_orders)
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, count(*) AS n_orders,
       100.0 * count(*) FILTER (WHERE order_status = 'cancelled') / count(*) AS cancelled_pct,
       100.0 * count(*) FILTER (WHERE order_status = 'returned') / count(*) AS returned_pct,
       100.0 * count(*) FILTER (WHERE order_status = 'cancelled') / count(*)
         + 100.0 * count(*) FILTER (WHERE order_status = 'returned') / count(*) AS lost_pct
FROM o GROUP BY 1
