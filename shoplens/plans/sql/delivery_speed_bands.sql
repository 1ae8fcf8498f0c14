-- shipments and mean fee per delivery-speed band, empty bands kept
WITH o AS (SELECT DISTINCT o.order_id FROM shop_orders o JOIN zip_areas z ON z.zip = o.zip),
s AS (SELECT s.*, s.delivery_date - s.ship_date AS t FROM shipments s JOIN o USING (order_id)),
b AS (SELECT CASE WHEN t > -1 AND t <= 2 THEN 'Fast' WHEN t > 2 AND t <= 5 THEN 'Normal'
                  WHEN t > 5 AND t <= 10 THEN 'Slow' WHEN t > 10 AND t <= 100 THEN 'Very Slow' END AS band, shipping_fee FROM s),
g AS (SELECT band, count(*) AS n, avg(shipping_fee) AS mean_fee FROM b WHERE band IS NOT NULL GROUP BY 1)
SELECT names.band, coalesce(g.n, 0) AS n_shipments, g.mean_fee
FROM (VALUES ('Fast'), ('Normal'), ('Slow'), ('Very Slow')) names(band) LEFT JOIN g USING (band)
