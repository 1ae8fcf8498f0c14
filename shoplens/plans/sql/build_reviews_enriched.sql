-- the review-grain mart; demographics of the customer named on the review
WITH o AS (SELECT DISTINCT * FROM shop_orders)
SELECT v.review_id, v.order_id, v.product_id, v.customer_id, v.review_date, v.rating, v.review_title,
       o.order_date, o.device_type, o.order_source, c.gender, c.age_group, z.region, z.city,
       p.product_name, p.category, p.segment, p.size, p.color, CAST(v.review_date - o.order_date AS INTEGER) AS days_to_review
FROM reviews v LEFT JOIN o USING (order_id) LEFT JOIN customers c ON c.customer_id = v.customer_id
LEFT JOIN zip_areas z ON z.zip = o.zip LEFT JOIN products p ON p.product_id = v.product_id
