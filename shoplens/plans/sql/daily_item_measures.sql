-- line measures per order date over distinct lines of orders of any status
WITH o AS (SELECT DISTINCT order_id, order_date FROM shop_orders),
     l AS (SELECT DISTINCT * FROM order_lines)
SELECT o.order_date,
       CAST(sum(l.quantity) AS BIGINT) AS units,
       sum(l.quantity * l.unit_price) AS gross_revenue,
       coalesce(sum(l.discount_amount), 0) AS discount_total,
       avg(l.discount_amount) AS discount_mean,
       count(DISTINCT l.product_id) AS n_products,
       count(l.promo_id) AS promo_lines,
       count(*) AS n_lines,
       100.0 * count(l.promo_id) / count(*) AS promo_pct
FROM l JOIN o USING (order_id)
GROUP BY o.order_date
