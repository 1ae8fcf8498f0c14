-- rows, distinct ids, date span and rating or revenue of each mart
WITH o AS (SELECT DISTINCT * FROM shop_orders),
l AS (SELECT DISTINCT * FROM order_lines),
tm AS (SELECT l.order_id, o.order_date, l.quantity * l.unit_price AS line_revenue
       FROM l LEFT JOIN o USING (order_id) LEFT JOIN payments p ON p.order_id = l.order_id LEFT JOIN shipments s ON s.order_id = l.order_id),
led AS (SELECT o.order_date AS date, sum(l.quantity * l.unit_price) AS revenue FROM l JOIN o USING (order_id) GROUP BY 1)
SELECT 'transaction_master' AS mart, count(*) AS n_rows, count(DISTINCT order_id) AS n_ids, min(order_date) AS first_date,
       max(order_date) AS last_date, CAST(NULL AS DOUBLE) AS mean_rating, sum(line_revenue) AS total_revenue FROM tm
UNION ALL SELECT 'returns_enriched', count(*), count(DISTINCT return_id), min(return_date), max(return_date), NULL, NULL FROM order_returns
UNION ALL SELECT 'reviews_enriched', count(*), count(DISTINCT review_id), min(review_date), max(review_date), avg(rating), NULL FROM reviews
UNION ALL SELECT 'daily_summary', count(*), count(DISTINCT date), min(date), max(date), NULL, sum(revenue) FROM led
