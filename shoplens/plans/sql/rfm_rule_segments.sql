-- every buying customer scored on paid recency, frequency and monetary value, labelled by rules
WITH o AS (SELECT DISTINCT order_id, customer_id, order_date FROM shop_orders),
pp AS (SELECT order_id, sum(payment_value) AS paid FROM payments GROUP BY 1),
per AS (SELECT customer_id, CAST((SELECT max(order_date) FROM o) - max(order_date) AS INTEGER) AS recency, count(*) AS frequency,
               coalesce(sum(pp.paid), 0) AS monetary FROM o LEFT JOIN pp USING (order_id) GROUP BY 1),
e AS (SELECT quantile_cont(recency, 0) AS r0, quantile_cont(recency, 0.25) AS r1, quantile_cont(recency, 0.5) AS r2,
             quantile_cont(recency, 0.75) AS r3, quantile_cont(recency, 1) AS r4,
             quantile_cont(monetary, 0) AS m0, quantile_cont(monetary, 0.25) AS m1, quantile_cont(monetary, 0.5) AS m2,
             quantile_cont(monetary, 0.75) AS m3, quantile_cont(monetary, 1) AS m4 FROM per),
s AS (SELECT customer_id, recency, frequency, monetary,
             CAST(CASE WHEN r0 = r1 OR r1 = r2 OR r2 = r3 OR r3 = r4 THEN 1
                       ELSE 5 - CASE WHEN recency <= r1 THEN 1 WHEN recency <= r2 THEN 2 WHEN recency <= r3 THEN 3 ELSE 4 END END AS INTEGER) AS r_score,
             CAST(CASE WHEN frequency = 1 THEN 1 WHEN frequency = 2 THEN 2 WHEN frequency <= 4 THEN 3 ELSE 4 END AS INTEGER) AS f_score,
             CAST(CASE WHEN m0 = m1 OR m1 = m2 OR m2 = m3 OR m3 = m4 THEN 1
                       ELSE CASE WHEN monetary <= m1 THEN 1 WHEN monetary <= m2 THEN 2 WHEN monetary <= m3 THEN 3 ELSE 4 END END AS INTEGER) AS m_score
      FROM per, e)
SELECT *, r_score::VARCHAR || f_score::VARCHAR || m_score::VARCHAR AS rfm_code,
       CASE WHEN r_score >= 3 AND f_score >= 3 AND m_score >= 3 THEN 'Champions' WHEN r_score >= 3 AND f_score >= 2 THEN 'Loyal Customers'
            WHEN r_score >= 3 THEN 'Recent/New' WHEN f_score >= 3 THEN 'At Risk' ELSE 'Hibernating / Lost' END AS segment
FROM s
