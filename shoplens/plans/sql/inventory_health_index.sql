-- stock health score 0-100 per inventory row, and the stockout-plus-overstock flag
WITH x AS (SELECT *, least(greatest(days_of_supply, 0), 500) AS d FROM inventory)
SELECT * EXCLUDE (d),
       round_even(10 * (25 * (1 - stockout_flag) + 25 * (1 - overstock_flag) + 25 * least(greatest(fill_rate, 0), 1)
         + CASE WHEN days_of_supply IS NULL THEN 5
                WHEN d < 7 THEN 0
                WHEN d < 30 THEN 25 * (d - 7) / 23
                WHEN d <= 90 THEN 25
                WHEN d <= 365 THEN 25 - 20 * (d - 90) / 275
                ELSE 5 END), 0) / 10 AS inventory_health_index,
       CASE WHEN stockout_flag = 1 AND overstock_flag = 1 THEN 1 ELSE 0 END AS dual_flag_anomaly
FROM x
