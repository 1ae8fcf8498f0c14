-- instalment plans ranked by mean payment value
WITH g AS (SELECT installments, count(*) AS n_payments, avg(payment_value) AS mean_payment FROM payments GROUP BY 1)
SELECT *, CAST(row_number() OVER (ORDER BY mean_payment DESC, installments) AS INTEGER) AS rank FROM g
