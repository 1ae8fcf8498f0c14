-- delivery time in days per shipment row
SELECT *, CAST(delivery_date - ship_date AS INTEGER) AS delivery_time FROM shipments
