-- return records, units and refunds per return date
SELECT return_date, count(*) AS n_returns, CAST(sum(return_quantity) AS BIGINT) AS return_units,
       sum(refund_amount) AS refund_total
FROM order_returns GROUP BY return_date
