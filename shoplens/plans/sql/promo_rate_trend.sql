-- monthly share of delivered lines with a promotion
WITH o AS (SELECT DISTINCT order_id, order_date FROM shop_orders WHERE order_status = 'delivered' AND order_date <= DATE '2021-12-31'),
l AS (SELECT DISTINCT * FROM order_lines)
SELECT CAST(date_trunc('month', o.order_date) AS DATE) AS month, count(*) AS n_lines,
       100.0 * count(l.promo_id) / count(*) AS promo_pct
FROM l JOIN o USING (order_id) JOIN products p USING (product_id) GROUP BY 1
