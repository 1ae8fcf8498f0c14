WITH l AS (SELECT DISTINCT * FROM order_lines), o AS (SELECT DISTINCT order_id, order_date FROM shop_orders)
SELECT l.order_id, l.line_no, c.promo_id, o.order_date,
       coalesce(l.promo_id = c.promo_id, false) OR coalesce(l.promo_id_2 = c.promo_id, false) AS used
FROM l JOIN o USING (order_id) LEFT JOIN products p USING (product_id)
JOIN promotions c ON o.order_date BETWEEN c.start_date AND c.end_date AND (c.applicable_category IS NULL OR c.applicable_category = p.category)
