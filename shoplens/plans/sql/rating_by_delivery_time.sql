-- mean rating per delivery time of 0-30 days with at least five reviews
WITH j AS (SELECT CAST(s.delivery_date - s.ship_date AS INTEGER) AS d, r.rating FROM reviews r JOIN shipments s USING (order_id))
SELECT d AS delivery_days, count(*) AS n_reviews, avg(rating) AS mean_rating FROM j
WHERE d BETWEEN 0 AND 30 AND rating IS NOT NULL GROUP BY d HAVING count(*) >= 5
