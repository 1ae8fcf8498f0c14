-- payment methods ranked by cancelled orders
WITH g AS (SELECT payment_method, count(*) AS n_orders FROM (SELECT DISTINCT * FROM shop_orders)
           WHERE order_status = 'cancelled' GROUP BY 1)
SELECT *, CAST(row_number() OVER (ORDER BY n_orders DESC, payment_method) AS INTEGER) AS rank FROM g
