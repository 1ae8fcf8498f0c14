-- signup moved back to the first order date when the customer ordered earlier
WITH f AS (SELECT customer_id, min(order_date) AS first_order FROM shop_orders GROUP BY customer_id)
SELECT c.customer_id, c.zip,
       CASE WHEN f.first_order < c.signup_date THEN f.first_order ELSE c.signup_date END AS signup_date,
       c.gender, c.age_group, c.acquisition_channel, c.signup_date AS signup_date_original
FROM customers c LEFT JOIN f USING (customer_id)
