-- catalogue unit margin per segment
SELECT segment, count(*) AS n_products, avg(price) AS mean_price, avg(cogs) AS mean_cogs,
       avg(100 * (price - cogs) / nullif(price, 0)) AS mean_margin_pct
FROM products GROUP BY segment
