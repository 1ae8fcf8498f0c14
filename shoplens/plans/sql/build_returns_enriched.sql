-- the return-grain mart
WITH o AS (SELECT DISTINCT * FROM shop_orders)
SELECT r.return_id, r.order_id, r.product_id, r.return_date, r.return_reason, r.return_quantity, r.refund_amount,
       o.order_date, o.customer_id, o.order_status, o.device_type, o.order_source, c.gender, c.age_group, z.region, z.city,
       p.product_name, p.category, p.segment, p.size, p.color, p.price AS list_price, p.cogs,
       CAST(r.return_date - o.order_date AS INTEGER) AS days_to_return
FROM order_returns r LEFT JOIN o USING (order_id) LEFT JOIN customers c ON c.customer_id = o.customer_id
LEFT JOIN zip_areas z ON z.zip = o.zip LEFT JOIN products p ON p.product_id = r.product_id
