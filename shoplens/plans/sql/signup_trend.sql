-- monthly signups of training-period customers, 3-month mean and overall mean
WITH m AS (SELECT CAST(date_trunc('month', signup_date) AS DATE) AS month, count(*) AS signups FROM customers
           WHERE signup_date IS NOT NULL AND signup_date <= DATE '2021-12-31' GROUP BY 1),
s AS (SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM m),
d AS (SELECT s.month, CAST(coalesce(m.signups, 0) AS BIGINT) AS signups FROM s LEFT JOIN m USING (month))
SELECT month, signups,
       CASE WHEN count(*) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) = 3
            THEN avg(signups) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) END AS ma3,
       avg(signups) OVER () AS overall_mean
FROM d
