-- product segments ranked by mean unit margin ratio
WITH g AS (SELECT segment, avg((price - cogs) / price) AS mean_margin FROM products WHERE price <> 0 GROUP BY 1)
SELECT *, CAST(row_number() OVER (ORDER BY mean_margin DESC, segment) AS INTEGER) AS rank FROM g
