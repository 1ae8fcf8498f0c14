-- percent change of revenue on the previous month and the previous year
WITH o AS (SELECT DISTINCT order_id, order_date, customer_id FROM shop_orders
           WHERE order_status = 'delivered' AND order_date <= DATE '2021-12-31'),
l AS (SELECT DISTINCT * FROM order_lines),
x AS (SELECT o.order_date, o.customer_id, l.*, l.quantity * l.unit_price AS g, l.quantity * p.cogs AS c
      FROM l JOIN o USING (order_id) JOIN products p USING (product_id)),
d AS (SELECT order_date AS date, sum(g) AS revenue, sum(c) AS cogs, sum(g) - sum(c) AS profit,
             CAST(sum(quantity) AS BIGINT) AS units, count(DISTINCT order_id) AS n_orders,
             count(DISTINCT customer_id) AS n_customers, coalesce(sum(discount_amount), 0) AS discount_sum,
             avg(discount_amount) AS discount_mean, avg(CASE WHEN promo_id IS NOT NULL THEN 1.0 ELSE 0.0 END) AS promo_rate
      FROM x GROUP BY order_date),
s AS (SELECT CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date FROM d),
f AS (SELECT s.date, coalesce(d.revenue, 0) AS revenue, coalesce(d.cogs, 0) AS cogs, coalesce(d.profit, 0) AS profit,
             coalesce(d.units, 0) AS units, coalesce(d.n_orders, 0) AS n_orders, coalesce(d.n_customers, 0) AS n_customers,
             coalesce(d.discount_sum, 0) AS discount_sum,
             CASE WHEN d.date IS NULL THEN 0 ELSE d.discount_mean END AS discount_mean,
             coalesce(d.promo_rate, 0) AS promo_rate
      FROM s LEFT JOIN d USING (date)),
base AS (SELECT *, coalesce(revenue / nullif(n_orders, 0), 0) AS aov, coalesce(units / nullif(n_orders, 0), 0) AS items_per_order,
                coalesce(100 * profit / nullif(revenue, 0), 0) AS margin_pct FROM f),
m AS (SELECT CAST(date_trunc('month', date) AS DATE) AS month, sum(revenue) AS revenue FROM base GROUP BY 1),
ms AS (SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM m),
mm AS (SELECT ms.month, coalesce(m.revenue, 0) AS revenue FROM ms LEFT JOIN m USING (month)),
p AS (SELECT 'month' AS grain, month AS period_start, revenue FROM mm
      UNION ALL SELECT 'year', CAST(date_trunc('year', month) AS DATE), sum(revenue) FROM mm GROUP BY 2)
SELECT grain, period_start, revenue,
       100 * (revenue - lag(revenue) OVER w) / nullif(lag(revenue) OVER w, 0) AS growth_pct
FROM p WINDOW w AS (PARTITION BY grain ORDER BY period_start)
