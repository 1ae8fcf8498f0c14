WITH l AS (SELECT DISTINCT * FROM order_lines), o AS (SELECT DISTINCT * FROM shop_orders WHERE order_status = 'delivered')
SELECT grouping(z.region) = 1 AS all_regions, grouping(p.category) = 1 AS all_categories, grouping(c.acquisition_channel) = 1 AS all_channels,
       z.region, p.category, c.acquisition_channel, sum(l.quantity * l.unit_price) AS revenue,
       count(DISTINCT o.order_id) AS n_orders, count(DISTINCT o.customer_id) AS n_customers
FROM l JOIN o USING (order_id) LEFT JOIN zip_areas z ON o.zip = z.zip LEFT JOIN products p USING (product_id)
LEFT JOIN customers c ON o.customer_id = c.customer_id
GROUP BY CUBE (z.region, p.category, c.acquisition_channel)
