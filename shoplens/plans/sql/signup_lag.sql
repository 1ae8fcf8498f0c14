-- share ordering before signup; days from repaired signup to first order
WITH f AS (SELECT customer_id, min(order_date) AS first_order FROM shop_orders GROUP BY customer_id),
c AS (SELECT c.customer_id, c.signup_date, f.first_order,
             CASE WHEN f.first_order < c.signup_date THEN f.first_order ELSE c.signup_date END AS repaired
      FROM customers c LEFT JOIN f USING (customer_id)),
x AS (SELECT *, CASE WHEN first_order IS NOT NULL AND signup_date IS NOT NULL THEN first_order - repaired END AS lag FROM c)
SELECT count(*) AS n_customers, count(*) FILTER (WHERE first_order < signup_date) AS n_before,
       100.0 * count(*) FILTER (WHERE first_order < signup_date) / count(*) AS pct_before,
       avg(lag) AS mean_lag_days, quantile_cont(lag, 0.5) AS median_lag_days
FROM x
