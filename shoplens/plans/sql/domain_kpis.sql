-- headline figures of the acquisition, product and operations views
WITH l AS (SELECT DISTINCT * FROM order_lines),
x AS (SELECT l.quantity * l.unit_price - coalesce(l.discount_amount, 0) AS r, l.quantity * p.cogs AS c
      FROM l LEFT JOIN products p USING (product_id)),
o AS (SELECT DISTINCT order_id, order_status FROM shop_orders)
SELECT (SELECT count(*) FROM customers) AS n_customers,
       (SELECT count(DISTINCT acquisition_channel) FROM customers) AS n_channels,
       (SELECT avg(s) FROM (SELECT sum(sessions) AS s FROM web_traffic GROUP BY date)) AS mean_daily_sessions,
       (SELECT avg(bounce_rate) FROM web_traffic) AS mean_bounce,
       (SELECT count(*) FROM products) AS n_products,
       (SELECT count(DISTINCT category) FROM products) AS n_categories,
       (SELECT sum(r) FROM x) AS net_revenue,
       (SELECT avg(100 * (r - c) / r) FROM x WHERE r <> 0 AND c IS NOT NULL) AS mean_line_margin_pct,
       (SELECT 100.0 * count(*) FILTER (WHERE order_status = 'returned') / count(*) FROM o) AS returned_pct,
       (SELECT avg(delivery_date - ship_date) FROM shipments) AS mean_delivery_days,
       (SELECT avg(rating) FROM reviews) AS mean_rating
