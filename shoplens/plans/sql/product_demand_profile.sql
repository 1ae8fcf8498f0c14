-- monthly revenue of each product as its own series: size, slope, growth, strengths and peak month
WITH o AS (SELECT DISTINCT order_id, order_date FROM shop_orders
           WHERE order_status = 'delivered' AND order_date <= DATE '2021-12-31'),
l AS (SELECT DISTINCT * FROM order_lines),
m AS (SELECT l.product_id, CAST(date_trunc('month', o.order_date) AS DATE) AS month, sum(l.quantity * l.unit_price) AS revenue
      FROM l JOIN o USING (order_id) JOIN products USING (product_id) GROUP BY ALL),
b AS (SELECT product_id, min(month) AS first_month, (SELECT max(month) FROM m) AS last_month FROM m GROUP BY product_id),
s AS (SELECT product_id, first_month, CAST(unnest(generate_series(first_month, last_month, INTERVAL 1 MONTH)) AS DATE) AS month FROM b),
d AS (SELECT s.*, coalesce(m.revenue, 0) AS revenue, row_number() OVER w AS t, count(*) OVER (PARTITION BY s.product_id) AS n
      FROM s LEFT JOIN m USING (product_id, month) WINDOW w AS (PARTITION BY s.product_id ORDER BY s.month)),
tr AS (SELECT *, CASE WHEN t > 6 AND t <= n - 6 THEN
          (sum(revenue) OVER (w ROWS BETWEEN 6 PRECEDING AND 6 FOLLOWING) - 0.5 * lag(revenue, 6) OVER w - 0.5 * lead(revenue, 6) OVER w) / 12 END AS trend
       FROM d WHERE n >= 24 WINDOW w AS (PARTITION BY product_id ORDER BY month)),
raw AS (SELECT product_id, month(month) AS pos, avg(revenue - trend) AS effect FROM tr WHERE trend IS NOT NULL GROUP BY ALL),
eff AS (SELECT product_id, pos, effect - avg(effect) OVER (PARTITION BY product_id) AS seasonal FROM raw),
v AS (SELECT product_id, var_pop(revenue - trend - seasonal) AS vr, var_pop(revenue - seasonal) AS vt, var_pop(revenue - trend) AS vs
      FROM tr JOIN eff USING (product_id) WHERE trend IS NOT NULL AND pos = month(month) GROUP BY product_id),
top AS (SELECT product_id, max(seasonal) AS best FROM eff GROUP BY product_id),
x AS (SELECT product_id, first_month, CAST(count(*) AS INTEGER) AS n_months, sum(revenue) AS revenue, regr_slope(revenue, t) AS slope,
             sum(revenue) FILTER (t > n - 12) AS late, sum(revenue) FILTER (t > n - 24 AND t <= n - 12) AS early, avg(revenue) AS mean
      FROM d GROUP BY product_id, first_month),
p AS (SELECT product_id, min(pos) AS peak FROM eff JOIN top USING (product_id) JOIN x USING (product_id) WHERE seasonal >= best - mean / 1e6 GROUP BY product_id)
SELECT product_id, first_month, n_months, revenue, CASE WHEN n_months > 1 THEN slope END AS slope,
       CASE WHEN n_months >= 24 AND early > 0 THEN 100 * (late - early) / early END AS yoy_pct,
       CASE WHEN vt > 0 THEN greatest(0, 1 - vr / vt) WHEN n_months >= 24 THEN 0 END AS trend_strength,
       CASE WHEN vs > 0 THEN greatest(0, 1 - vr / vs) WHEN n_months >= 24 THEN 0 END AS seasonal_strength,
       CAST(peak AS INTEGER) AS peak_month
FROM x LEFT JOIN v USING (product_id) LEFT JOIN p USING (product_id)
