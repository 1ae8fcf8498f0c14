-- traffic sources by mean bounce rate, lowest first
WITH g AS (SELECT traffic_source, avg(bounce_rate) AS mean_bounce FROM web_traffic GROUP BY 1)
SELECT *, CAST(row_number() OVER (ORDER BY mean_bounce, traffic_source) AS INTEGER) AS rank FROM g
