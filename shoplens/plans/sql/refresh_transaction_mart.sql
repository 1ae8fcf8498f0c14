-- the mart by order year, before and after the rows that landed from February 2022 on; a year only ever gains rows
WITH o AS (SELECT DISTINCT * FROM shop_orders), l AS (SELECT DISTINCT * FROM order_lines),
     pay AS (SELECT order_id, count(*) AS n FROM payments GROUP BY order_id), ship AS (SELECT order_id, count(*) AS n FROM shipments GROUP BY order_id),
     m AS (SELECT year(o.order_date) AS order_year, l.quantity * l.unit_price AS revenue, coalesce(pay.n, 1) * coalesce(ship.n, 1) AS n,
                  l.loaded_at < TIMESTAMP '2022-02-01' AND o.loaded_at < TIMESTAMP '2022-02-01' AS early
           FROM l LEFT JOIN o USING (order_id) LEFT JOIN pay USING (order_id) LEFT JOIN ship USING (order_id))
SELECT order_year::int AS order_year, coalesce(sum(n) FILTER (early), 0)::bigint AS n_rows_before, sum(n)::bigint AS n_rows, sum(n * revenue) AS revenue,
       coalesce(sum(n) FILTER (early), 0) <> sum(n) AS rewritten
FROM m GROUP BY order_year
