-- adjusted sample skewness of daily delivered revenue and order value, raw and after log1p
WITH o AS (SELECT DISTINCT order_id, order_date FROM shop_orders WHERE order_status = 'delivered' AND order_date <= DATE '2021-12-31'),
l AS (SELECT DISTINCT * FROM order_lines),
d AS (SELECT o.order_date AS date, sum(l.quantity * l.unit_price) AS revenue FROM l JOIN o USING (order_id) GROUP BY 1),
s AS (SELECT CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date FROM d),
v AS (SELECT 'daily_revenue' AS measure, coalesce(d.revenue, 0) AS x FROM s LEFT JOIN d USING (date)
      UNION ALL SELECT 'order_value', sum(payment_value) FROM payments GROUP BY order_id),
k AS (SELECT measure, count(x) AS n, skewness(x) AS skew, skewness(ln(1 + x)) AS log1p_skew FROM v GROUP BY 1)
SELECT *, CASE WHEN abs(skew) > 1 THEN 'high' WHEN abs(skew) > 0.5 THEN 'moderate' ELSE 'low' END AS label FROM k
