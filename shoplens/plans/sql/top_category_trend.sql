-- monthly delivered revenue of the five largest categories with a 3-month mean
WITH o AS (SELECT DISTINCT order_id, order_date FROM shop_orders WHERE order_status = 'delivered' AND order_date <= DATE '2021-12-31'),
l AS (SELECT DISTINCT * FROM order_lines),
x AS (SELECT p.category, CAST(date_trunc('month', o.order_date) AS DATE) AS month, l.quantity * l.unit_price AS g
      FROM l JOIN o USING (order_id) JOIN products p USING (product_id)),
top AS (SELECT category FROM x GROUP BY 1 ORDER BY sum(g) DESC, category LIMIT 5),
ms AS (SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM x),
m AS (SELECT category, month, sum(g) AS revenue FROM x GROUP BY 1, 2),
grid AS (SELECT t.category, ms.month, coalesce(m.revenue, 0) AS revenue FROM top t CROSS JOIN ms LEFT JOIN m USING (category, month))
SELECT category, month, revenue,
       CASE WHEN count(*) OVER w = 3 THEN avg(revenue) OVER w END AS ma3
FROM grid WINDOW w AS (PARTITION BY category ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
