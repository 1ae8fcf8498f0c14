-- delivered training customers scored by recency, frequency and monetary quartiles
WITH o AS (SELECT DISTINCT order_id, customer_id, order_date FROM shop_orders
           WHERE order_status = 'delivered' AND order_date <= DATE '2021-12-31'),
rv AS (SELECT order_id, sum(quantity * unit_price) AS rev FROM (SELECT DISTINCT * FROM order_lines) GROUP BY 1),
per AS (SELECT customer_id, CAST(DATE '2021-12-31' - max(order_date) AS INTEGER) AS recency, count(*) AS frequency,
               coalesce(sum(rv.rev), 0) AS monetary FROM o LEFT JOIN rv USING (order_id) GROUP BY 1),
e AS (SELECT quantile_cont(recency, 0.25) AS e1, quantile_cont(recency, 0.5) AS e2, quantile_cont(recency, 0.75) AS e3, count(*) AS n FROM per),
r AS (SELECT per.*, 5 - CASE WHEN recency <= e1 THEN 1 WHEN recency <= e2 THEN 2 WHEN recency <= e3 THEN 3 ELSE 4 END AS r_score,
             row_number() OVER (ORDER BY frequency, customer_id) AS fr, row_number() OVER (ORDER BY monetary, customer_id) AS mr, n
      FROM per, e),
s AS (SELECT customer_id, recency, frequency, monetary, CAST(r_score AS INTEGER) AS r_score,
             CAST(CASE WHEN n <= 1 THEN 1 ELSE greatest(1, ceil(4.0 * (fr - 1) / (n - 1))) END AS INTEGER) AS f_score,
             CAST(CASE WHEN n <= 1 THEN 1 ELSE greatest(1, ceil(4.0 * (mr - 1) / (n - 1))) END AS INTEGER) AS m_score FROM r)
SELECT *, CAST(r_score + f_score + m_score AS INTEGER) AS rfm_score,
       CASE WHEN r_score + f_score + m_score >= 10 THEN 'Champions' WHEN r_score + f_score + m_score >= 8 THEN 'Loyal'
            WHEN r_score + f_score + m_score >= 6 THEN 'Potential' WHEN r_score + f_score + m_score >= 4 THEN 'At Risk' ELSE 'Lost' END AS segment
FROM s
