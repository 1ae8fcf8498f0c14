-- regions ranked by net line revenue of orders not cancelled
WITH o AS (SELECT DISTINCT order_id, zip FROM shop_orders WHERE order_status <> 'cancelled'),
l AS (SELECT DISTINCT * FROM order_lines),
g AS (SELECT z.region, sum(l.quantity * l.unit_price - coalesce(l.discount_amount, 0)) AS net_revenue
      FROM l JOIN o USING (order_id) JOIN zip_areas z ON z.zip = o.zip GROUP BY 1)
SELECT *, CAST(row_number() OVER (ORDER BY net_revenue DESC, region) AS INTEGER) AS rank FROM g
