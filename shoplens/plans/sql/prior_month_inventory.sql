-- each calendar day with the totals of exactly the previous month-end snapshot
WITH days AS (
    SELECT CAST(unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY)) AS DATE) AS date
    FROM shop_orders),
s AS (
    SELECT snapshot_date,
           CAST(sum(stock_on_hand) AS BIGINT) AS inv_stock_on_hand,
           CAST(sum(units_received) AS BIGINT) AS inv_units_received,
           CAST(sum(units_sold) AS BIGINT) AS inv_units_sold,
           CAST(sum(stockout_flag) AS BIGINT) AS inv_stockout_flags,
           CAST(sum(overstock_flag) AS BIGINT) AS inv_overstock_flags,
           avg(fill_rate) AS inv_fill_rate_mean,
           avg(stockout_days) AS inv_stockout_days_mean,
           avg(sell_through_rate) AS inv_sell_through_mean
    FROM inventory GROUP BY snapshot_date)
SELECT d.date, CAST(last_day(d.date - INTERVAL 1 MONTH) AS DATE) AS inv_snapshot_date,
       s.inv_stock_on_hand, s.inv_units_received, s.inv_units_sold, s.inv_stockout_flags, s.inv_overstock_flags,
       s.inv_fill_rate_mean, s.inv_stockout_days_mean, s.inv_sell_through_mean
FROM days d LEFT JOIN s ON s.snapshot_date = CAST(last_day(d.date - INTERVAL 1 MONTH) AS DATE)
