-- order lift, elasticity, margin and profit change per category and percentage discount level
WITH o AS (SELECT DISTINCT order_id, order_date FROM shop_orders WHERE order_status = 'delivered'),
l AS (SELECT DISTINCT * FROM order_lines),
x AS (SELECT l.order_id, o.order_date, p.category, l.quantity * l.unit_price AS g, l.quantity * l.unit_price - l.quantity * p.cogs AS pr,
             CASE WHEN l.promo_id IS NULL THEN 0.0 ELSE m.discount_value END AS level
      FROM l JOIN o USING (order_id) JOIN products p USING (product_id) LEFT JOIN promotions m ON m.promo_id = l.promo_id
      WHERE l.promo_id IS NULL OR m.promo_type = 'percentage'),
dd AS (SELECT category, level, avg(n) AS daily FROM (SELECT category, level, order_date, count(DISTINCT order_id) AS n FROM x GROUP BY ALL) GROUP BY ALL),
st AS (SELECT category, level, count(*) AS n_lines, CASE WHEN sum(g) > 0 THEN 100 * sum(pr) / sum(g) ELSE 0 END AS margin,
              avg(pr) AS mean_profit FROM x GROUP BY ALL),
lv AS (SELECT * FROM st JOIN dd USING (category, level)),
b AS (SELECT category, daily AS bd, margin AS bm, mean_profit AS bp FROM lv WHERE level = 0),
el AS (SELECT lv.category, lv.level, lv.n_lines,
              CASE WHEN b.bd > 0 THEN 100 * (lv.daily - b.bd) / b.bd ELSE 0 END AS lift_pct,
              lv.margin - b.bm AS margin_change_pp,
              CASE WHEN b.bp > 0 THEN 100 * (lv.mean_profit - b.bp) / b.bp ELSE 0 END AS profit_change_pct
       FROM lv JOIN b USING (category) WHERE lv.level > 0 AND lv.n_lines >= 30)
SELECT category, level, n_lines, lift_pct, lift_pct / level AS elasticity, margin_change_pp, profit_change_pct FROM el
