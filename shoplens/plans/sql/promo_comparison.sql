-- all lines with and without a promotion: orders, mean net revenue, quantity and discount
WITH l AS (SELECT DISTINCT * FROM order_lines)
SELECT promo_id IS NOT NULL AS has_promo, count(DISTINCT order_id) AS n_orders,
       avg(quantity * unit_price - coalesce(discount_amount, 0)) AS mean_net_revenue, avg(quantity) AS mean_quantity,
       avg(coalesce(discount_amount, 0)) AS mean_discount
FROM l GROUP BY 1
