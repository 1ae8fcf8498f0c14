-- per region: orders, paid revenue and mean delivery days
WITH o AS (SELECT DISTINCT o.order_id, z.region FROM shop_orders o JOIN zip_areas z ON z.zip = o.zip),
a AS (SELECT region, count(*) AS n_orders FROM o GROUP BY 1),
p AS (SELECT o.region, sum(p.payment_value) AS paid_revenue FROM payments p JOIN o USING (order_id) GROUP BY 1),
d AS (SELECT o.region, avg(s.delivery_date - s.ship_date) AS mean_delivery_days FROM shipments s JOIN o USING (order_id)
      WHERE s.delivery_date IS NOT NULL AND s.ship_date IS NOT NULL GROUP BY 1)
SELECT a.region, a.n_orders, p.paid_revenue, d.mean_delivery_days FROM a LEFT JOIN p USING (region) LEFT JOIN d USING (region)
