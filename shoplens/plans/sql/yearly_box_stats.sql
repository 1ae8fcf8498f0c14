-- box-plot statistics of daily ledger revenue, overall and per year
WITH o AS (SELECT DISTINCT order_id, order_date FROM shop_orders),
l AS (SELECT DISTINCT * FROM order_lines),
led AS (SELECT o.order_date AS date, sum(l.quantity * l.unit_price) AS revenue, coalesce(sum(l.quantity * p.cogs), 0) AS cogs
        FROM l JOIN o USING (order_id) LEFT JOIN products p USING (product_id) GROUP BY 1),
p AS (SELECT 'all' AS period, revenue AS v FROM led UNION ALL SELECT CAST(year(date) AS VARCHAR), revenue FROM led),
s AS (SELECT period, count(*) AS n_days, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3 FROM p GROUP BY 1),
w AS (SELECT s.period, min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
             max(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)) AS whisker_high FROM p JOIN s USING (period) GROUP BY 1)
SELECT s.period, s.n_days, s.q1, s.median, s.q3, s.q3 - s.q1 AS iqr, w.whisker_low, w.whisker_high,
       (SELECT count(*) FROM p WHERE p.period = s.period AND (p.v < w.whisker_low OR p.v > w.whisker_high)) AS n_outliers
FROM s JOIN w USING (period)
