-- units returned for size reasons per product size
WITH r AS (SELECT p.size, o.return_quantity FROM order_returns o JOIN products p USING (product_id)
           WHERE lower(o.return_reason) LIKE '%size%'),
g AS (SELECT size, count(*) AS n_returns, CAST(sum(return_quantity) AS BIGINT) AS returned_units FROM r GROUP BY 1)
SELECT *, 100.0 * returned_units / sum(returned_units) OVER () AS share_pct FROM g
