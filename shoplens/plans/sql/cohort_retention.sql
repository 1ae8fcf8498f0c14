-- share of each first-order-month cohort buying in each later month
WITH o AS (SELECT DISTINCT order_id, customer_id, order_date FROM shop_orders
           WHERE order_status = 'delivered' AND order_date <= DATE '2021-12-31'),
f AS (SELECT customer_id, date_trunc('month', min(order_date)) AS cohort FROM o GROUP BY 1),
c AS (SELECT CAST(f.cohort AS DATE) AS cohort,
             CAST((year(o.order_date) * 12 + month(o.order_date)) - (year(f.cohort) * 12 + month(f.cohort)) AS INTEGER) AS "offset",
             count(DISTINCT o.customer_id) AS active
      FROM o JOIN f USING (customer_id) GROUP BY 1, 2)
SELECT c.cohort, c."offset", c.active, s.active AS cohort_size, c.active / s.active AS retention
FROM c JOIN c s ON s.cohort = c.cohort AND s."offset" = 0
