-- the day-grain mart over ledger days
WITH o AS (SELECT DISTINCT * FROM shop_orders),
l AS (SELECT DISTINCT * FROM order_lines),
lo AS (SELECT l.*, o.order_date FROM l JOIN o USING (order_id)),
led AS (SELECT lo.order_date AS date, sum(lo.quantity * lo.unit_price) AS revenue, coalesce(sum(lo.quantity * p.cogs), 0) AS cogs
        FROM lo LEFT JOIN products p USING (product_id) GROUP BY 1),
oc AS (SELECT order_date AS date, count(*) AS n_orders, count(DISTINCT customer_id) AS n_customers,
              count(*) FILTER (WHERE order_status = 'delivered') AS n_delivered, count(*) FILTER (WHERE order_status = 'cancelled') AS n_cancelled,
              count(*) FILTER (WHERE order_status = 'returned') AS n_returned, count(*) FILTER (WHERE order_status = 'shipped') AS n_shipped,
              count(*) FILTER (WHERE order_status = 'pending') AS n_pending FROM o GROUP BY 1),
im AS (SELECT order_date AS date, CAST(sum(quantity) AS BIGINT) AS units, sum(quantity * unit_price) AS gross_revenue,
              coalesce(sum(discount_amount), 0) AS discount_total, avg(discount_amount) AS discount_mean,
              count(DISTINCT product_id) AS n_products, count(promo_id) AS promo_lines, count(*) AS n_lines,
              100.0 * count(promo_id) / count(*) AS promo_pct FROM lo GROUP BY 1),
tr AS (SELECT date, CAST(sum(sessions) AS BIGINT) AS sessions, CAST(sum(unique_visitors) AS BIGINT) AS unique_visitors,
              CAST(sum(page_views) AS BIGINT) AS page_views, avg(bounce_rate) AS bounce_rate_mean,
              avg(avg_session_duration_sec) AS session_duration_mean FROM web_traffic GROUP BY 1),
rt AS (SELECT return_date AS date, count(*) AS n_returns, CAST(sum(return_quantity) AS BIGINT) AS return_units,
              sum(refund_amount) AS refund_total FROM order_returns GROUP BY 1),
sh AS (SELECT ship_date AS date, count(*) AS n_shipments, avg(shipping_fee) AS shipping_fee_mean,
              coalesce(sum(shipping_fee), 0) AS shipping_fee_total FROM shipments GROUP BY 1),
pm AS (SELECT o.order_date AS date, avg(p.payment_value) AS payment_value_mean, avg(p.installments) AS installments_mean
       FROM payments p JOIN o USING (order_id) GROUP BY 1),
inv AS (SELECT snapshot_date, CAST(sum(stock_on_hand) AS BIGINT) AS inv_stock_on_hand, CAST(sum(units_received) AS BIGINT) AS inv_units_received,
               CAST(sum(units_sold) AS BIGINT) AS inv_units_sold, CAST(sum(stockout_flag) AS BIGINT) AS inv_stockout_flags,
               CAST(sum(overstock_flag) AS BIGINT) AS inv_overstock_flags, avg(fill_rate) AS inv_fill_rate_mean,
               avg(stockout_days) AS inv_stockout_days_mean, avg(sell_through_rate) AS inv_sell_through_mean FROM inventory GROUP BY 1)
SELECT led.date, led.revenue, led.cogs, CAST(year(led.date) AS INTEGER) AS year, CAST(month(led.date) AS INTEGER) AS month,
       CAST(quarter(led.date) AS INTEGER) AS quarter, CAST(dayofweek(led.date) AS INTEGER) AS day_of_week,
       oc.n_orders, oc.n_customers, oc.n_delivered, oc.n_cancelled, oc.n_returned, oc.n_shipped, oc.n_pending,
       im.units, im.gross_revenue, im.discount_total, im.discount_mean, im.n_products, im.promo_lines, im.n_lines, im.promo_pct,
       tr.sessions, tr.unique_visitors, tr.page_views, tr.bounce_rate_mean, tr.session_duration_mean,
       coalesce(rt.n_returns, 0) AS n_returns, coalesce(rt.return_units, 0) AS return_units, coalesce(rt.refund_total, 0) AS refund_total,
       coalesce(sh.n_shipments, 0) AS n_shipments, sh.shipping_fee_mean, coalesce(sh.shipping_fee_total, 0) AS shipping_fee_total,
       pm.payment_value_mean, pm.installments_mean,
       inv.inv_stock_on_hand, inv.inv_units_received, inv.inv_units_sold, inv.inv_stockout_flags, inv.inv_overstock_flags,
       inv.inv_fill_rate_mean, inv.inv_stockout_days_mean, inv.inv_sell_through_mean
FROM led LEFT JOIN oc USING (date) LEFT JOIN im USING (date) LEFT JOIN tr USING (date) LEFT JOIN rt USING (date)
LEFT JOIN sh USING (date) LEFT JOIN pm USING (date)
LEFT JOIN inv ON inv.snapshot_date = CAST(last_day(led.date - INTERVAL 1 MONTH) AS DATE)
