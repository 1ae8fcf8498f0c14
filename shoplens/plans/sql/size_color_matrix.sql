-- mean sell-through and stockout rate over the full size by colour grid
WITH j AS (SELECT p.size, p.color, i.sell_through_rate, i.stockout_flag FROM inventory i JOIN products p USING (product_id)),
g AS (SELECT size, color, count(*) AS n, avg(sell_through_rate) AS st, avg(stockout_flag) AS so FROM j GROUP BY ALL),
grid AS (SELECT s.size, c.color FROM (VALUES ('S'), ('M'), ('L'), ('XL')) s(size), (SELECT DISTINCT color FROM products) c)
SELECT grid.size, grid.color, coalesce(g.n, 0) AS n_rows, coalesce(g.st, 0) AS mean_sell_through, coalesce(g.so, 0) AS stockout_rate
FROM grid LEFT JOIN g USING (size, color)
