-- daily active buyers, signups and first-order line share, with lagged means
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
fo AS (SELECT customer_id, min(order_date) AS first_order FROM x GROUP BY 1),
act AS (SELECT x.order_date AS date, count(DISTINCT x.customer_id) AS a,
               avg(CASE WHEN x.order_date = fo.first_order THEN 1.0 ELSE 0.0 END) AS nr
        FROM x JOIN fo USING (customer_id) GROUP BY 1),
su AS (SELECT signup_date AS date, count(*) AS s FROM customers WHERE signup_date IS NOT NULL GROUP BY 1),
j AS (SELECT base.date, CAST(coalesce(act.a, 0) AS BIGINT) AS active, CAST(coalesce(su.s, 0) AS BIGINT) AS signups,
             coalesce(act.nr, 0) AS new_ratio FROM base LEFT JOIN act USING (date) LEFT JOIN su USING (date))
SELECT *, avg(active) OVER w7 AS active_mean_7, avg(active) OVER w30 AS active_mean_30, avg(signups) OVER w7 AS signups_mean_7,
       avg(signups) OVER w30 AS signups_mean_30, avg(new_ratio) OVER w7 AS new_ratio_mean_7
FROM j WINDOW w7 AS (ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING), w30 AS (ORDER BY date ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)
