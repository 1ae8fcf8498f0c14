-- monthly sessions and mean bounce rate, with the mean of monthly sessions
WITH m AS (SELECT CAST(date_trunc('month', date) AS DATE) AS month, CAST(sum(sessions) AS BIGINT) AS sessions,
                  avg(bounce_rate) AS bounce_rate_mean FROM web_traffic GROUP BY 1)
SELECT *, avg(sessions) OVER () AS mean_monthly_sessions FROM m
