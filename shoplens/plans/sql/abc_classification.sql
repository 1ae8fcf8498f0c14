-- A/B/C product classes by cumulative share of net revenue
WITH l AS (SELECT DISTINCT * FROM order_lines WHERE product_id IN (SELECT product_id FROM products)),
g AS (SELECT product_id, sum(quantity * unit_price - coalesce(discount_amount, 0)) AS net_revenue FROM l GROUP BY 1),
r AS (SELECT product_id, net_revenue, row_number() OVER (ORDER BY net_revenue DESC, product_id) AS rank,
             100 * sum(net_revenue) OVER (ORDER BY net_revenue DESC, product_id ROWS UNBOUNDED PRECEDING)
                 / sum(net_revenue) OVER () AS cum_pct,
             count(*) OVER () AS n, sum(net_revenue) OVER () AS tot FROM g),
c AS (SELECT *, 100.0 * rank / n AS rank_pct, CASE WHEN cum_pct <= 80 THEN 'A' WHEN cum_pct <= 95 THEN 'B' ELSE 'C' END AS abc FROM r)
SELECT product_id, net_revenue, rank, rank_pct, cum_pct, abc, count(*) OVER (PARTITION BY abc) AS class_products,
       100 * sum(net_revenue) OVER (PARTITION BY abc) / tot AS class_revenue_share_pct
FROM c
