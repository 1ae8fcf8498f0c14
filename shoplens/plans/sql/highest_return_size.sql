-- product sizes ranked by return rows per order line
WITH p AS (SELECT product_id, size FROM products WHERE size IN ('S', 'M', 'L', 'XL')),
r AS (SELECT p.size, count(*) AS return_count FROM order_returns JOIN p USING (product_id) GROUP BY 1),
l AS (SELECT p.size, count(*) AS line_count FROM (SELECT DISTINCT * FROM order_lines) JOIN p USING (product_id) GROUP BY 1),
g AS (SELECT size, return_count, line_count, return_count / line_count AS return_rate FROM r JOIN l USING (size))
SELECT *, CAST(row_number() OVER (ORDER BY return_rate DESC, size) AS INTEGER) AS rank FROM g
