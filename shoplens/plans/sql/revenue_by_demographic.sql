-- delivered revenue by customer gender and by age group
WITH o AS (SELECT DISTINCT order_id, customer_id FROM shop_orders
           WHERE order_status = 'delivered' AND order_date <= DATE '2021-12-31'),
l AS (SELECT DISTINCT * FROM order_lines),
x AS (SELECT l.quantity * l.unit_price AS g, c.gender, c.age_group
      FROM l JOIN o USING (order_id) JOIN products p USING (product_id) LEFT JOIN customers c ON c.customer_id = o.customer_id),
v AS (SELECT 'gender' AS dimension, gender AS value, g FROM x UNION ALL SELECT 'age_group', age_group, g FROM x),
s AS (SELECT dimension, value, sum(g) AS revenue FROM v WHERE value IS NOT NULL GROUP BY ALL)
SELECT dimension, value, revenue, 100 * revenue / sum(revenue) OVER (PARTITION BY dimension) AS share_pct FROM s
