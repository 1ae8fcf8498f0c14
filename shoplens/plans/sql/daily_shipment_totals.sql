-- shipments per ship date with mean and total fee
SELECT ship_date, count(*) AS n_shipments, avg(shipping_fee) AS shipping_fee_mean,
       coalesce(sum(shipping_fee), 0) AS shipping_fee_total
FROM shipments GROUP BY ship_date
