-- trailing and centred moving averages of dense daily delivered revenue
WITH o AS (SELECT DISTINCT order_id, order_date FROM shop_orders WHERE order_status = 'delivered' AND order_date <= DATE '2021-12-31'),
l AS (SELECT DISTINCT * FROM order_lines),
d AS (SELECT o.order_date AS date, sum(l.quantity * l.unit_price) AS revenue
      FROM l JOIN o USING (order_id) JOIN products p USING (product_id) GROUP BY 1),
s AS (SELECT CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date FROM d),
x AS (SELECT s.date, coalesce(d.revenue, 0) AS revenue FROM s LEFT JOIN d USING (date))
SELECT date, revenue,
       CASE WHEN count(*) OVER w3 = 3 THEN avg(revenue) OVER w3 END AS ma3,
       CASE WHEN count(*) OVER w30 = 30 THEN avg(revenue) OVER w30 END AS ma30,
       CASE WHEN count(*) OVER c30 = 30 THEN avg(revenue) OVER c30 END AS cma30,
       CASE WHEN count(*) OVER c90 = 90 THEN avg(revenue) OVER c90 END AS cma90
FROM x
WINDOW w3 AS (ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW),
       w30 AS (ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW),
       c30 AS (ORDER BY date ROWS BETWEEN 15 PRECEDING AND 14 FOLLOWING),
       c90 AS (ORDER BY date ROWS BETWEEN 45 PRECEDING AND 44 FOLLOWING)
