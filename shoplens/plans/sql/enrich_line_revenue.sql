-- distinct lines with net revenue, profit, discount rate and discounted flag
WITH l AS (SELECT DISTINCT * FROM order_lines)
SELECT l.*,
       l.quantity * l.unit_price - coalesce(l.discount_amount, 0) AS item_revenue,
       l.quantity * l.unit_price - coalesce(l.discount_amount, 0) - l.quantity * p.cogs AS item_profit,
       coalesce(l.discount_amount, 0) / nullif(l.quantity * l.unit_price, 0) AS discount_rate,
       CASE WHEN coalesce(l.discount_amount, 0) > 0 THEN 1 ELSE 0 END AS is_discounted
FROM l LEFT JOIN products p USING (product_id)
