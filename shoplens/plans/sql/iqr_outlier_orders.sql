-- orders whose paid value lies outside 1.5 interquartile ranges
WITH v AS (SELECT order_id, sum(payment_value) AS order_value FROM payments GROUP BY order_id),
q AS (SELECT quantile_cont(order_value, 0.25) AS q1, quantile_cont(order_value, 0.75) AS q3 FROM v),
o AS (SELECT v.order_id, v.order_value, CASE WHEN v.order_value < q1 - 1.5 * (q3 - q1) THEN 'low' ELSE 'high' END AS side
      FROM v, q WHERE v.order_value < q1 - 1.5 * (q3 - q1) OR v.order_value > q3 + 1.5 * (q3 - q1))
SELECT *, CAST(row_number() OVER (ORDER BY order_value DESC, order_id) AS INTEGER) AS rank FROM o
