WITH basket AS (SELECT DISTINCT order_id, product_id FROM order_lines),
     n AS (SELECT count(DISTINCT order_id) AS n FROM basket),
     one AS (SELECT product_id, count(*) AS n FROM basket GROUP BY 1),
     two AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS n_orders
             FROM basket a JOIN basket b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY 1, 2)
SELECT product_a, product_b, n_orders, n_orders / n.n AS support, n_orders / x.n AS confidence_ab, n_orders / y.n AS confidence_ba,
       n_orders * n.n / (x.n * y.n) AS lift
FROM two, n JOIN one x ON x.product_id = product_a JOIN one y ON y.product_id = product_b
