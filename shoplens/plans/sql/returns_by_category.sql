-- return rows and lost line value per category, plus a total
WITH l AS (SELECT DISTINCT * FROM order_lines),
j AS (SELECT p.category, l.quantity * l.unit_price - coalesce(l.discount_amount, 0) AS lost
      FROM order_returns r LEFT JOIN l ON l.order_id = r.order_id AND l.product_id = r.product_id
      JOIN products p ON p.product_id = r.product_id),
g AS (SELECT category, count(*) AS n_rows, coalesce(sum(lost), 0) AS lost_value FROM j GROUP BY 1)
SELECT * FROM g UNION ALL SELECT 'TOTAL', CAST(sum(n_rows) AS BIGINT), sum(lost_value) FROM g
