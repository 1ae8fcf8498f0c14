-- product-months with both stockout and overstock, and total reorder flags
WITH pm AS (SELECT product_id, date_trunc('month', snapshot_date) AS m, max(stockout_flag) AS so, max(overstock_flag) AS ov
            FROM inventory GROUP BY 1, 2)
SELECT count(*) AS n_product_months, count(*) FILTER (WHERE so = 1 AND ov = 1) AS dual_months,
       100.0 * count(*) FILTER (WHERE so = 1 AND ov = 1) / count(*) AS dual_share_pct,
       (SELECT CAST(coalesce(sum(reorder_flag), 0) AS BIGINT) FROM inventory) AS reorder_flags
FROM pm
