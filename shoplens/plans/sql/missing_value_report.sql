-- columns holding nulls, with count and share of the table's rows
WITH c AS (
    SELECT 'zip_areas' AS table_name, 'zip' AS column_name, count(*) - count(zip) AS n_null, count(*) AS n FROM zip_areas
    UNION ALL
    SELECT 'zip_areas' AS table_name, 'city' AS column_name, count(*) - count(city) AS n_null, count(*) AS n FROM zip_areas
    UNION ALL
    SELECT 'zip_areas' AS table_name, 'region' AS column_name, count(*) - count(region) AS n_null, count(*) AS n FROM zip_areas
    UNION ALL
    SELECT 'zip_areas' AS table_name, 'district' AS column_name, count(*) - count(district) AS n_null, count(*) AS n FROM zip_areas
    UNION ALL
    SELECT 'promotions' AS table_name, 'promo_id' AS column_name, count(*) - count(promo_id) AS n_null, count(*) AS n FROM promotions
    UNION ALL
    SELECT 'promotions' AS table_name, 'promo_name' AS column_name, count(*) - count(promo_name) AS n_null, count(*) AS n FROM promotions
    UNION ALL
    SELECT 'promotions' AS table_name, 'promo_type' AS column_name, count(*) - count(promo_type) AS n_null, count(*) AS n FROM promotions
    UNION ALL
    SELECT 'promotions' AS table_name, 'discount_value' AS column_name, count(*) - count(discount_value) AS n_null, count(*) AS n FROM promotions
    UNION ALL
    SELECT 'promotions' AS table_name, 'start_date' AS column_name, count(*) - count(start_date) AS n_null, count(*) AS n FROM promotions
    UNION ALL
    SELECT 'promotions' AS table_name, 'end_date' AS column_name, count(*) - count(end_date) AS n_null, count(*) AS n FROM promotions
    UNION ALL
    SELECT 'promotions' AS table_name, 'applicable_category' AS column_name, count(*) - count(applicable_category) AS n_null, count(*) AS n FROM promotions
    UNION ALL
    SELECT 'promotions' AS table_name, 'promo_channel' AS column_name, count(*) - count(promo_channel) AS n_null, count(*) AS n FROM promotions
    UNION ALL
    SELECT 'promotions' AS table_name, 'stackable_flag' AS column_name, count(*) - count(stackable_flag) AS n_null, count(*) AS n FROM promotions
    UNION ALL
    SELECT 'promotions' AS table_name, 'min_order_value' AS column_name, count(*) - count(min_order_value) AS n_null, count(*) AS n FROM promotions
    UNION ALL
    SELECT 'products' AS table_name, 'product_id' AS column_name, count(*) - count(product_id) AS n_null, count(*) AS n FROM products
    UNION ALL
    SELECT 'products' AS table_name, 'product_name' AS column_name, count(*) - count(product_name) AS n_null, count(*) AS n FROM products
    UNION ALL
    SELECT 'products' AS table_name, 'category' AS column_name, count(*) - count(category) AS n_null, count(*) AS n FROM products
    UNION ALL
    SELECT 'products' AS table_name, 'segment' AS column_name, count(*) - count(segment) AS n_null, count(*) AS n FROM products
    UNION ALL
    SELECT 'products' AS table_name, 'size' AS column_name, count(*) - count(size) AS n_null, count(*) AS n FROM products
    UNION ALL
    SELECT 'products' AS table_name, 'color' AS column_name, count(*) - count(color) AS n_null, count(*) AS n FROM products
    UNION ALL
    SELECT 'products' AS table_name, 'price' AS column_name, count(*) - count(price) AS n_null, count(*) AS n FROM products
    UNION ALL
    SELECT 'products' AS table_name, 'cogs' AS column_name, count(*) - count(cogs) AS n_null, count(*) AS n FROM products
    UNION ALL
    SELECT 'customers' AS table_name, 'customer_id' AS column_name, count(*) - count(customer_id) AS n_null, count(*) AS n FROM customers
    UNION ALL
    SELECT 'customers' AS table_name, 'zip' AS column_name, count(*) - count(zip) AS n_null, count(*) AS n FROM customers
    UNION ALL
    SELECT 'customers' AS table_name, 'signup_date' AS column_name, count(*) - count(signup_date) AS n_null, count(*) AS n FROM customers
    UNION ALL
    SELECT 'customers' AS table_name, 'gender' AS column_name, count(*) - count(gender) AS n_null, count(*) AS n FROM customers
    UNION ALL
    SELECT 'customers' AS table_name, 'age_group' AS column_name, count(*) - count(age_group) AS n_null, count(*) AS n FROM customers
    UNION ALL
    SELECT 'customers' AS table_name, 'acquisition_channel' AS column_name, count(*) - count(acquisition_channel) AS n_null, count(*) AS n FROM customers
    UNION ALL
    SELECT 'shop_orders' AS table_name, 'order_id' AS column_name, count(*) - count(order_id) AS n_null, count(*) AS n FROM shop_orders
    UNION ALL
    SELECT 'shop_orders' AS table_name, 'order_date' AS column_name, count(*) - count(order_date) AS n_null, count(*) AS n FROM shop_orders
    UNION ALL
    SELECT 'shop_orders' AS table_name, 'customer_id' AS column_name, count(*) - count(customer_id) AS n_null, count(*) AS n FROM shop_orders
    UNION ALL
    SELECT 'shop_orders' AS table_name, 'zip' AS column_name, count(*) - count(zip) AS n_null, count(*) AS n FROM shop_orders
    UNION ALL
    SELECT 'shop_orders' AS table_name, 'order_status' AS column_name, count(*) - count(order_status) AS n_null, count(*) AS n FROM shop_orders
    UNION ALL
    SELECT 'shop_orders' AS table_name, 'payment_method' AS column_name, count(*) - count(payment_method) AS n_null, count(*) AS n FROM shop_orders
    UNION ALL
    SELECT 'shop_orders' AS table_name, 'device_type' AS column_name, count(*) - count(device_type) AS n_null, count(*) AS n FROM shop_orders
    UNION ALL
    SELECT 'shop_orders' AS table_name, 'order_source' AS column_name, count(*) - count(order_source) AS n_null, count(*) AS n FROM shop_orders
    UNION ALL
    SELECT 'shop_orders' AS table_name, 'loaded_at' AS column_name, count(*) - count(loaded_at) AS n_null, count(*) AS n FROM shop_orders
    UNION ALL
    SELECT 'order_lines' AS table_name, 'order_id' AS column_name, count(*) - count(order_id) AS n_null, count(*) AS n FROM order_lines
    UNION ALL
    SELECT 'order_lines' AS table_name, 'line_no' AS column_name, count(*) - count(line_no) AS n_null, count(*) AS n FROM order_lines
    UNION ALL
    SELECT 'order_lines' AS table_name, 'product_id' AS column_name, count(*) - count(product_id) AS n_null, count(*) AS n FROM order_lines
    UNION ALL
    SELECT 'order_lines' AS table_name, 'quantity' AS column_name, count(*) - count(quantity) AS n_null, count(*) AS n FROM order_lines
    UNION ALL
    SELECT 'order_lines' AS table_name, 'unit_price' AS column_name, count(*) - count(unit_price) AS n_null, count(*) AS n FROM order_lines
    UNION ALL
    SELECT 'order_lines' AS table_name, 'discount_amount' AS column_name, count(*) - count(discount_amount) AS n_null, count(*) AS n FROM order_lines
    UNION ALL
    SELECT 'order_lines' AS table_name, 'promo_id' AS column_name, count(*) - count(promo_id) AS n_null, count(*) AS n FROM order_lines
    UNION ALL
    SELECT 'order_lines' AS table_name, 'promo_id_2' AS column_name, count(*) - count(promo_id_2) AS n_null, count(*) AS n FROM order_lines
    UNION ALL
    SELECT 'order_lines' AS table_name, 'loaded_at' AS column_name, count(*) - count(loaded_at) AS n_null, count(*) AS n FROM order_lines
    UNION ALL
    SELECT 'payments' AS table_name, 'order_id' AS column_name, count(*) - count(order_id) AS n_null, count(*) AS n FROM payments
    UNION ALL
    SELECT 'payments' AS table_name, 'payment_method' AS column_name, count(*) - count(payment_method) AS n_null, count(*) AS n FROM payments
    UNION ALL
    SELECT 'payments' AS table_name, 'payment_value' AS column_name, count(*) - count(payment_value) AS n_null, count(*) AS n FROM payments
    UNION ALL
    SELECT 'payments' AS table_name, 'installments' AS column_name, count(*) - count(installments) AS n_null, count(*) AS n FROM payments
    UNION ALL
    SELECT 'shipments' AS table_name, 'order_id' AS column_name, count(*) - count(order_id) AS n_null, count(*) AS n FROM shipments
    UNION ALL
    SELECT 'shipments' AS table_name, 'ship_date' AS column_name, count(*) - count(ship_date) AS n_null, count(*) AS n FROM shipments
    UNION ALL
    SELECT 'shipments' AS table_name, 'delivery_date' AS column_name, count(*) - count(delivery_date) AS n_null, count(*) AS n FROM shipments
    UNION ALL
    SELECT 'shipments' AS table_name, 'shipping_fee' AS column_name, count(*) - count(shipping_fee) AS n_null, count(*) AS n FROM shipments
    UNION ALL
    SELECT 'order_returns' AS table_name, 'return_id' AS column_name, count(*) - count(return_id) AS n_null, count(*) AS n FROM order_returns
    UNION ALL
    SELECT 'order_returns' AS table_name, 'order_id' AS column_name, count(*) - count(order_id) AS n_null, count(*) AS n FROM order_returns
    UNION ALL
    SELECT 'order_returns' AS table_name, 'product_id' AS column_name, count(*) - count(product_id) AS n_null, count(*) AS n FROM order_returns
    UNION ALL
    SELECT 'order_returns' AS table_name, 'return_date' AS column_name, count(*) - count(return_date) AS n_null, count(*) AS n FROM order_returns
    UNION ALL
    SELECT 'order_returns' AS table_name, 'return_reason' AS column_name, count(*) - count(return_reason) AS n_null, count(*) AS n FROM order_returns
    UNION ALL
    SELECT 'order_returns' AS table_name, 'return_quantity' AS column_name, count(*) - count(return_quantity) AS n_null, count(*) AS n FROM order_returns
    UNION ALL
    SELECT 'order_returns' AS table_name, 'refund_amount' AS column_name, count(*) - count(refund_amount) AS n_null, count(*) AS n FROM order_returns
    UNION ALL
    SELECT 'reviews' AS table_name, 'review_id' AS column_name, count(*) - count(review_id) AS n_null, count(*) AS n FROM reviews
    UNION ALL
    SELECT 'reviews' AS table_name, 'order_id' AS column_name, count(*) - count(order_id) AS n_null, count(*) AS n FROM reviews
    UNION ALL
    SELECT 'reviews' AS table_name, 'product_id' AS column_name, count(*) - count(product_id) AS n_null, count(*) AS n FROM reviews
    UNION ALL
    SELECT 'reviews' AS table_name, 'customer_id' AS column_name, count(*) - count(customer_id) AS n_null, count(*) AS n FROM reviews
    UNION ALL
    SELECT 'reviews' AS table_name, 'review_date' AS column_name, count(*) - count(review_date) AS n_null, count(*) AS n FROM reviews
    UNION ALL
    SELECT 'reviews' AS table_name, 'rating' AS column_name, count(*) - count(rating) AS n_null, count(*) AS n FROM reviews
    UNION ALL
    SELECT 'reviews' AS table_name, 'review_title' AS column_name, count(*) - count(review_title) AS n_null, count(*) AS n FROM reviews
    UNION ALL
    SELECT 'inventory' AS table_name, 'snapshot_date' AS column_name, count(*) - count(snapshot_date) AS n_null, count(*) AS n FROM inventory
    UNION ALL
    SELECT 'inventory' AS table_name, 'product_id' AS column_name, count(*) - count(product_id) AS n_null, count(*) AS n FROM inventory
    UNION ALL
    SELECT 'inventory' AS table_name, 'product_name' AS column_name, count(*) - count(product_name) AS n_null, count(*) AS n FROM inventory
    UNION ALL
    SELECT 'inventory' AS table_name, 'category' AS column_name, count(*) - count(category) AS n_null, count(*) AS n FROM inventory
    UNION ALL
    SELECT 'inventory' AS table_name, 'segment' AS column_name, count(*) - count(segment) AS n_null, count(*) AS n FROM inventory
    UNION ALL
    SELECT 'inventory' AS table_name, 'stock_on_hand' AS column_name, count(*) - count(stock_on_hand) AS n_null, count(*) AS n FROM inventory
    UNION ALL
    SELECT 'inventory' AS table_name, 'units_received' AS column_name, count(*) - count(units_received) AS n_null, count(*) AS n FROM inventory
    UNION ALL
    SELECT 'inventory' AS table_name, 'units_sold' AS column_name, count(*) - count(units_sold) AS n_null, count(*) AS n FROM inventory
    UNION ALL
    SELECT 'inventory' AS table_name, 'stockout_days' AS column_name, count(*) - count(stockout_days) AS n_null, count(*) AS n FROM inventory
    UNION ALL
    SELECT 'inventory' AS table_name, 'days_of_supply' AS column_name, count(*) - count(days_of_supply) AS n_null, count(*) AS n FROM inventory
    UNION ALL
    SELECT 'inventory' AS table_name, 'fill_rate' AS column_name, count(*) - count(fill_rate) AS n_null, count(*) AS n FROM inventory
    UNION ALL
    SELECT 'inventory' AS table_name, 'sell_through_rate' AS column_name, count(*) - count(sell_through_rate) AS n_null, count(*) AS n FROM inventory
    UNION ALL
    SELECT 'inventory' AS table_name, 'stockout_flag' AS column_name, count(*) - count(stockout_flag) AS n_null, count(*) AS n FROM inventory
    UNION ALL
    SELECT 'inventory' AS table_name, 'overstock_flag' AS column_name, count(*) - count(overstock_flag) AS n_null, count(*) AS n FROM inventory
    UNION ALL
    SELECT 'inventory' AS table_name, 'reorder_flag' AS column_name, count(*) - count(reorder_flag) AS n_null, count(*) AS n FROM inventory
    UNION ALL
    SELECT 'web_traffic' AS table_name, 'date' AS column_name, count(*) - count(date) AS n_null, count(*) AS n FROM web_traffic
    UNION ALL
    SELECT 'web_traffic' AS table_name, 'traffic_source' AS column_name, count(*) - count(traffic_source) AS n_null, count(*) AS n FROM web_traffic
    UNION ALL
    SELECT 'web_traffic' AS table_name, 'sessions' AS column_name, count(*) - count(sessions) AS n_null, count(*) AS n FROM web_traffic
    UNION ALL
    SELECT 'web_traffic' AS table_name, 'unique_visitors' AS column_name, count(*) - count(unique_visitors) AS n_null, count(*) AS n FROM web_traffic
    UNION ALL
    SELECT 'web_traffic' AS table_name, 'page_views' AS column_name, count(*) - count(page_views) AS n_null, count(*) AS n FROM web_traffic
    UNION ALL
    SELECT 'web_traffic' AS table_name, 'bounce_rate' AS column_name, count(*) - count(bounce_rate) AS n_null, count(*) AS n FROM web_traffic
    UNION ALL
    SELECT 'web_traffic' AS table_name, 'avg_session_duration_sec' AS column_name, count(*) - count(avg_session_duration_sec) AS n_null, count(*) AS n FROM web_traffic)
SELECT table_name, column_name, n_null, 100.0 * n_null / n AS null_pct FROM c WHERE n_null > 0
