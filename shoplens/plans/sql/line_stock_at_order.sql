WITH l AS (SELECT DISTINCT * FROM order_lines), o AS (SELECT DISTINCT order_id, order_date FROM shop_orders),
     d AS (SELECT l.order_id, l.line_no, l.product_id, o.order_date FROM l LEFT JOIN o USING (order_id)),
     i AS (SELECT DISTINCT product_id, snapshot_date, stock_on_hand, days_of_supply, stockout_flag FROM inventory)
SELECT d.order_id, d.line_no, d.product_id, d.order_date, i.snapshot_date, i.stock_on_hand, i.days_of_supply, i.stockout_flag,
       (d.order_date - i.snapshot_date)::int AS snapshot_age
FROM d ASOF LEFT JOIN i ON d.product_id = i.product_id AND d.order_date >= i.snapshot_date
