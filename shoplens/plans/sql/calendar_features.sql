-- calendar, season, event and Fourier features per base date
WITH o AS (SELECT DISTINCT order_id, order_date, customer_id FROM shop_orders
           WHERE order_status = 'delivered' AND order_date <= DATE '2021-12-31'),
l AS (SELECT DISTINCT * FROM order_lines),
x AS (SELECT o.order_date, o.customer_id, l.*, l.quantity * l.unit_price AS g, l.quantity * p.cogs AS c, p.category, p.segment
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
                coalesce(100 * profit / nullif(revenue, 0), 0) AS margin_pct FROM f)
SELECT date,
       CAST(year(date) AS INTEGER) AS year,
       CAST(month(date) AS INTEGER) AS month,
       CAST(quarter(date) AS INTEGER) AS quarter,
       CAST(isodow(date) - 1 AS INTEGER) AS weekday,
       CAST(day(date) AS INTEGER) AS day_of_month,
       CAST(dayofyear(date) AS INTEGER) AS day_of_year,
       CAST(weekofyear(date) AS INTEGER) AS iso_week,
       CASE WHEN isodow(date) >= 6 THEN 1 ELSE 0 END AS is_weekend,
       CASE WHEN day(date) = 1 THEN 1 ELSE 0 END AS is_month_start,
       CASE WHEN date = last_day(date) THEN 1 ELSE 0 END AS is_month_end,
       CASE WHEN date = CAST(date_trunc('quarter', date) AS DATE) THEN 1 ELSE 0 END AS is_quarter_start,
       CASE WHEN date = CAST(date_trunc('quarter', date) + INTERVAL 3 MONTH - INTERVAL 1 DAY AS DATE) THEN 1 ELSE 0 END AS is_quarter_end,
       CAST((day(date) - 1) // 7 + 1 AS INTEGER) AS week_of_month,
       CASE WHEN month(date) BETWEEN 3 AND 8 THEN 'hot_rainy' WHEN month(date) BETWEEN 9 AND 11 THEN 'cool' ELSE 'cold' END AS season,
       CASE WHEN month(date) * 100 + day(date) BETWEEN 115 AND 215 THEN 1 ELSE 0 END AS is_tet,
       CASE WHEN month(date) * 100 + day(date) BETWEEN 1109 AND 1113 THEN 1 ELSE 0 END AS is_1111,
       CASE WHEN month(date) * 100 + day(date) BETWEEN 1210 AND 1214 THEN 1 ELSE 0 END AS is_1212,
       sin(2 * pi() * 1 * dayofyear(date) / 365.25) AS doy_sin_1,
       cos(2 * pi() * 1 * dayofyear(date) / 365.25) AS doy_cos_1,
       sin(2 * pi() * 2 * dayofyear(date) / 365.25) AS doy_sin_2,
       cos(2 * pi() * 2 * dayofyear(date) / 365.25) AS doy_cos_2,
       sin(2 * pi() * 3 * dayofyear(date) / 365.25) AS doy_sin_3,
       cos(2 * pi() * 3 * dayofyear(date) / 365.25) AS doy_cos_3,
       sin(2 * pi() * 1 * (isodow(date) - 1) / 7.0) AS dow_sin_1,
       cos(2 * pi() * 1 * (isodow(date) - 1) / 7.0) AS dow_cos_1,
       sin(2 * pi() * 2 * (isodow(date) - 1) / 7.0) AS dow_sin_2,
       cos(2 * pi() * 2 * (isodow(date) - 1) / 7.0) AS dow_cos_2,
       sin(2 * pi() * 1 * day(date) / 30.44) AS dom_sin_1,
       cos(2 * pi() * 1 * day(date) / 30.44) AS dom_cos_1,
       sin(2 * pi() * 2 * day(date) / 30.44) AS dom_sin_2,
       cos(2 * pi() * 2 * day(date) / 30.44) AS dom_cos_2
FROM base
