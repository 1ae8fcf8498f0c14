-- lift of 11 November and 12 December over ledger days within a week either side
WITH o AS (SELECT DISTINCT order_id, order_date FROM shop_orders),
l AS (SELECT DISTINCT * FROM order_lines),
d AS (SELECT o.order_date AS date, sum(l.quantity * l.unit_price) AS revenue FROM l JOIN o USING (order_id) GROUP BY 1),
w AS (SELECT date, revenue, avg(revenue) OVER (ORDER BY date RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 7 DAY FOLLOWING) AS window_mean FROM d)
SELECT date, CASE WHEN month(date) = 11 THEN '11-11' ELSE '12-12' END AS event, revenue, window_mean,
       revenue / window_mean AS lift, revenue / window_mean > 1.5 AS notable
FROM w WHERE (month(date) = 11 AND day(date) = 11) OR (month(date) = 12 AND day(date) = 12)
