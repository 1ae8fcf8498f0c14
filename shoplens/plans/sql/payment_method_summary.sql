-- payment count, mean value and mean instalments per payment method
SELECT payment_method, count(*) AS n_payments, avg(payment_value) AS mean_value, avg(installments) AS mean_installments
FROM payments GROUP BY payment_method
