-- one line per order and product; first non-null value by line number per column
WITH l AS (SELECT DISTINCT * FROM order_lines)
SELECT order_id, product_id,
       CAST(sum(quantity) AS BIGINT) AS quantity,
       arg_min(unit_price, line_no) FILTER (WHERE unit_price IS NOT NULL) AS unit_price,
       sum(coalesce(discount_amount, 0)) AS discount_amount,
       arg_min(promo_id, line_no) FILTER (WHERE promo_id IS NOT NULL) AS promo_id,
       arg_min(promo_id_2, line_no) FILTER (WHERE promo_id_2 IS NOT NULL) AS promo_id_2
FROM l GROUP BY order_id, product_id
