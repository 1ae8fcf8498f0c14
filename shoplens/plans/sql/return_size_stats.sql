-- typical return: median quantity and mean refund
SELECT count(*) AS n_returns, quantile_cont(return_quantity, 0.5) AS median_quantity, avg(refund_amount) AS mean_refund
FROM order_returns
