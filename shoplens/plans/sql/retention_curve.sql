-- mean cohort retention per month offset
WITH o AS (SELECT DISTINCT order_id, customer_id, order_date FROM shop_orders
           WHERE order_status = 'delivered' AND order_date <= DATE '2021-12-31'),
f AS (SELECT customer_id, date_trunc('month', min(order_date)) AS cohort FROM o GROUP BY 1),
c AS (SELECT f.cohort, (year(o.order_date) * 12 + month(o.order_date)) - (year(f.cohort) * 12 + month(f.cohort)) AS k,
             count(DISTINCT o.customer_id) AS active FROM o JOIN f USING (customer_id) GROUP BY 1, 2),
r AS (SELECT c.k, c.active / s.active AS retention FROM c JOIN c s ON s.cohort = c.cohort AND s.k = 0)
SELECT CAST(k AS INTEGER) AS "offset", count(*) AS n_cohorts, avg(retention) AS mean_retention FROM r GROUP BY k
