-- age groups ranked by orders per ordering customer
WITH o AS (SELECT DISTINCT order_id, customer_id FROM shop_orders),
g AS (SELECT c.age_group, count(*) AS n_orders, count(DISTINCT o.customer_id) AS n_buyers
      FROM o JOIN customers c USING (customer_id) WHERE c.age_group IS NOT NULL GROUP BY 1)
SELECT *, n_orders / n_buyers AS orders_per_buyer,
       CAST(row_number() OVER (ORDER BY n_orders / n_buyers DESC, age_group) AS INTEGER) AS rank FROM g
