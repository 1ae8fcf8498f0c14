-- return reasons among returns of Streetwear products
WITH g AS (SELECT r.return_reason, count(*) AS n_returns FROM order_returns r
           WHERE r.product_id IN (SELECT product_id FROM products WHERE category = 'Streetwear') GROUP BY 1)
SELECT *, CAST(row_number() OVER (ORDER BY n_returns DESC, return_reason ASC NULLS LAST) AS INTEGER) AS rank FROM g
