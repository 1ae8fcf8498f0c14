-- share of distinct order lines carrying a promotion
WITH l AS (SELECT DISTINCT * FROM order_lines)
SELECT count(*) AS n_lines, count(promo_id) AS promo_lines, 100.0 * count(promo_id) / count(*) AS promo_pct FROM l
