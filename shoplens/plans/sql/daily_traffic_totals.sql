-- site traffic summed over sources per date, plain means of bounce rate and duration
SELECT date,
       CAST(sum(sessions) AS BIGINT) AS sessions,
       CAST(sum(unique_visitors) AS BIGINT) AS unique_visitors,
       CAST(sum(page_views) AS BIGINT) AS page_views,
       avg(bounce_rate) AS bounce_rate_mean,
       avg(avg_session_duration_sec) AS session_duration_mean
FROM web_traffic GROUP BY date
