-- count, mean, sample std, min, quartiles and max of the main money and quantity columns
WITH l AS (SELECT DISTINCT * FROM order_lines),
v AS (
    SELECT 'products' AS table_name, 'price' AS column_name, price::DOUBLE AS x FROM products
    UNION ALL SELECT 'products', 'cogs', cogs FROM products
    UNION ALL SELECT 'payments', 'payment_value', payment_value FROM payments
    UNION ALL SELECT 'order_lines', 'quantity', quantity FROM l
    UNION ALL SELECT 'order_lines', 'unit_price', unit_price FROM l
    UNION ALL SELECT 'shipments', 'shipping_fee', shipping_fee FROM shipments
    UNION ALL SELECT 'order_returns', 'refund_amount', refund_amount FROM order_returns
    UNION ALL SELECT 'reviews', 'rating', rating FROM reviews)
SELECT table_name, column_name, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
       quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75, max(x) AS max
FROM v WHERE x IS NOT NULL GROUP BY table_name, column_name
