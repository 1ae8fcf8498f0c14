-- gross revenue less product cost, discounts and shipping, with running totals
WITH l AS (SELECT DISTINCT * FROM order_lines),
a AS (SELECT sum(l.quantity * l.unit_price) AS g, -coalesce(sum(l.quantity * p.cogs), 0) AS c,
             -coalesce(sum(coalesce(l.discount_amount, 0)), 0) AS d FROM l LEFT JOIN products p USING (product_id)),
s AS (SELECT -coalesce(sum(shipping_fee), 0) AS sh FROM shipments)
SELECT * FROM (VALUES (1, 'gross_revenue'), (2, 'cogs'), (3, 'discounts'), (4, 'shipping'), (5, 'net_profit')) v(step_no, step)
CROSS JOIN LATERAL (
    SELECT CASE v.step_no WHEN 1 THEN g WHEN 2 THEN c WHEN 3 THEN d WHEN 4 THEN sh ELSE g + c + d + sh END AS amount,
           CASE v.step_no WHEN 1 THEN g WHEN 2 THEN g + c WHEN 3 THEN g + c + d ELSE g + c + d + sh END AS cumulative
    FROM a, s)
