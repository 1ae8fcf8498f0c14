-- the line-grain mart: each distinct line with its order, customer, area, product, payment, shipment, promotions
WITH o AS (SELECT DISTINCT * FROM shop_orders),
l AS (SELECT DISTINCT * FROM order_lines)
SELECT l.order_id, l.product_id, l.quantity, l.unit_price, l.discount_amount, l.promo_id, l.promo_id_2,
       o.order_date, o.customer_id, o.zip, o.order_status, o.payment_method AS order_payment_method, o.device_type, o.order_source,
       c.signup_date AS customer_signup_date, c.gender, c.age_group, c.acquisition_channel, z.city, z.region, z.district,
       p.product_name, p.category, p.segment, p.size, p.color, p.price AS list_price, p.cogs,
       pay.payment_value, pay.installments, s.ship_date, s.delivery_date, s.shipping_fee,
       p1.promo_name AS promo1_name, p1.promo_type AS promo1_type, p1.discount_value AS promo1_discount_value,
       p2.promo_name AS promo2_name, p2.promo_type AS promo2_type, p2.discount_value AS promo2_discount_value,
       l.quantity * l.unit_price AS line_revenue, l.quantity * p.cogs AS line_cogs,
       l.quantity * l.unit_price - l.quantity * p.cogs AS gross_profit,
       CASE WHEN l.quantity * l.unit_price > 0 THEN (l.quantity * l.unit_price - l.quantity * p.cogs) / (l.quantity * l.unit_price) ELSE 0 END AS gross_margin,
       CAST(s.ship_date - o.order_date AS INTEGER) AS processing_days, CAST(s.delivery_date - s.ship_date AS INTEGER) AS delivery_days,
       CAST(year(o.order_date) AS INTEGER) AS order_year, CAST(month(o.order_date) AS INTEGER) AS order_month,
       CAST(quarter(o.order_date) AS INTEGER) AS order_quarter, CAST(dayofweek(o.order_date) AS INTEGER) AS order_dow
FROM l LEFT JOIN o USING (order_id) LEFT JOIN customers c ON c.customer_id = o.customer_id LEFT JOIN zip_areas z ON z.zip = o.zip
LEFT JOIN products p ON p.product_id = l.product_id LEFT JOIN payments pay ON pay.order_id = l.order_id
LEFT JOIN shipments s ON s.order_id = l.order_id LEFT JOIN promotions p1 ON p1.promo_id = l.promo_id
LEFT JOIN promotions p2 ON p2.promo_id = l.promo_id_2
