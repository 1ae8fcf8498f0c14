-- monthly sums of the dense daily base series, every month from first to last
WITH o AS (SELECT DISTINCT order_id, order_date, customer_id FROM shop_orders
           WHERE order_status = 'delivered' AND order_date <= DATE '2021-12-31'),
l AS (SELECT DISTINCT * FROM order_lines),
x AS (SELECT o.order_date, l.order_id, l.quantity, l.quantity * l.unit_price AS g, l.quantity * p.cogs AS c
      FROM l JOIN o USING (order_id) JOIN products p USING (product_id)),
d AS (SELECT order_date AS date, sum(g) AS revenue, sum(c) AS cogs, sum(quantity) AS units, count(DISTINCT order_id) AS n_orders
      FROM x GROUP BY 1),
m AS (SELECT CAST(date_trunc('month', date) AS DATE) AS month, sum(revenue) AS revenue, sum(cogs) AS cogs,
             sum(units) AS units, sum(n_orders) AS n_orders FROM d GROUP BY 1),
s AS (SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM m)
SELECT s.month, CAST(year(s.month) AS INTEGER) AS year, CAST(month(s.month) AS INTEGER) AS month_of_year,
       coalesce(m.revenue, 0) AS revenue, coalesce(m.cogs, 0) AS cogs, coalesce(m.revenue - m.cogs, 0) AS profit,
       CAST(coalesce(m.units, 0) AS BIGINT) AS units, CAST(coalesce(m.n_orders, 0) AS BIGINT) AS n_orders
FROM s LEFT JOIN m USING (month)
