-- distinct orders with paid total, calendar fields and delivery region
WITH o AS (SELECT DISTINCT * FROM shop_orders),
     p AS (SELECT order_id, sum(payment_value) AS total_amount FROM payments GROUP BY order_id)
SELECT o.*, p.total_amount,
       CAST(date_trunc('month', o.order_date) AS DATE) AS order_month,
       CAST(quarter(o.order_date) AS INTEGER) AS order_quarter,
       CAST(year(o.order_date) AS INTEGER) AS order_year,
       CAST(isodow(o.order_date) - 1 AS INTEGER) AS day_of_week,
       CASE WHEN isodow(o.order_date) >= 6 THEN 1 ELSE 0 END AS is_weekend,
       z.region, z.district
FROM o LEFT JOIN p USING (order_id) LEFT JOIN zip_areas z ON z.zip = o.zip
