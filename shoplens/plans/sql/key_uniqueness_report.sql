-- duplicate keys per raw table: surplus rows, surplus non-null rows, keys held by several rows
WITH k AS (
    SELECT 'promotions' AS table_name, 'promo_id' AS key_columns, promo_id::VARCHAR AS k, promo_id IS NOT NULL AS nn FROM promotions
    UNION ALL SELECT 'products', 'product_id', product_id::VARCHAR, product_id IS NOT NULL FROM products
    UNION ALL SELECT 'customers', 'customer_id', customer_id::VARCHAR, customer_id IS NOT NULL FROM customers
    UNION ALL SELECT 'zip_areas', 'zip', zip::VARCHAR, zip IS NOT NULL FROM zip_areas
    UNION ALL SELECT 'shop_orders', 'order_id', order_id::VARCHAR, order_id IS NOT NULL FROM shop_orders
    UNION ALL SELECT 'payments', 'order_id', order_id::VARCHAR, order_id IS NOT NULL FROM payments
    UNION ALL SELECT 'order_returns', 'return_id', return_id, return_id IS NOT NULL FROM order_returns
    UNION ALL SELECT 'reviews', 'review_id', review_id, review_id IS NOT NULL FROM reviews
    UNION ALL SELECT 'order_lines', 'order_id,product_id', order_id::VARCHAR || '|' || product_id::VARCHAR,
                     order_id IS NOT NULL AND product_id IS NOT NULL FROM order_lines),
g AS (SELECT table_name, key_columns, k, nn, count(*) AS n FROM k GROUP BY ALL)
SELECT table_name, key_columns, CAST(sum(n) AS BIGINT) AS n_rows, CAST(sum(n) - count(*) AS BIGINT) AS dup_rows,
       CAST(coalesce(sum(n) FILTER (WHERE nn), 0) - count(*) FILTER (WHERE nn) AS BIGINT) AS dup_nonnull,
       count(*) FILTER (WHERE n > 1) AS dup_groups
FROM g GROUP BY table_name, key_columns
