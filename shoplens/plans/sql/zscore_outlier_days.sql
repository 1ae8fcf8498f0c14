-- days whose delivered revenue is more than three population deviations from the mean
WITH o AS (SELECT DISTINCT order_id, order_date FROM shop_orders WHERE order_status = 'delivered' AND order_date <= DATE '2021-12-31'),
l AS (SELECT DISTINCT * FROM order_lines),
d AS (SELECT o.order_date AS date, sum(l.quantity * l.unit_price) AS revenue FROM l JOIN o USING (order_id) GROUP BY 1),
s AS (SELECT CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date FROM d),
v AS (SELECT s.date, coalesce(d.revenue, 0) AS revenue FROM s LEFT JOIN d USING (date)),
z AS (SELECT date, revenue, (revenue - avg(revenue) OVER ()) / nullif(stddev_pop(revenue) OVER (), 0) AS z FROM v)
SELECT * FROM z WHERE abs(z) > 3
