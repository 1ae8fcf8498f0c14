-- order sources placed by volume and order value against the mean over sources
WITH o AS (SELECT DISTINCT order_id, order_source FROM shop_orders),
p AS (SELECT order_id, sum(payment_value) AS paid FROM payments GROUP BY order_id),
g AS (SELECT order_source, count(*) AS n_orders, avg(p.paid) AS aov, coalesce(sum(p.paid), 0) AS total_paid
      FROM o LEFT JOIN p USING (order_id) GROUP BY 1),
m AS (SELECT avg(n_orders) AS mn, avg(aov) AS ma FROM g)
SELECT order_source, n_orders, aov, total_paid,
       CASE WHEN n_orders >= mn AND aov >= ma THEN 'Stars' WHEN aov >= ma THEN 'Growth'
            WHEN n_orders >= mn THEN 'Cash Cow' ELSE 'Review' END AS quadrant
FROM g, m
