WITH o AS (SELECT DISTINCT * FROM shop_orders),
     of_order AS (
         SELECT o.customer_id, o.order_date, o.order_status,
                (SELECT sum(payment_value) FROM payments p WHERE p.order_id = o.order_id) AS paid,
                l.units, l.gross, r.n_returns, r.refunds
         FROM o
         LEFT JOIN (SELECT order_id, sum(quantity) AS units, sum(quantity * unit_price) AS gross
                    FROM (SELECT DISTINCT * FROM order_lines) GROUP BY 1) l ON l.order_id = o.order_id
         LEFT JOIN (SELECT order_id, count(*) AS n_returns, sum(refund_amount) AS refunds FROM order_returns GROUP BY 1) r ON r.order_id = o.order_id),
     h AS (SELECT customer_id, min(order_date) AS first_order_date, max(order_date) AS last_order_date, count(*) AS n_orders,
                  count(*) FILTER (order_status = 'delivered') AS n_delivered, count(*) FILTER (order_status = 'cancelled') AS n_cancelled,
                  sum(paid) AS paid_total, sum(units) AS units, sum(gross) AS gross_revenue, sum(n_returns) AS n_returns, sum(refunds) AS refund_total
           FROM of_order GROUP BY 1),
     w AS (SELECT customer_id, count(*) AS n_reviews, avg(rating) AS mean_rating FROM reviews GROUP BY 1)
SELECT c.customer_id, c.signup_date, c.gender, c.age_group, c.acquisition_channel, z.region, z.city, h.first_order_date, h.last_order_date,
       coalesce(h.n_orders, 0) AS n_orders, coalesce(h.n_delivered, 0) AS n_delivered, coalesce(h.n_cancelled, 0) AS n_cancelled,
       coalesce(h.paid_total, 0) AS paid_total, coalesce(h.units, 0) AS units, coalesce(h.gross_revenue, 0) AS gross_revenue,
       coalesce(h.n_returns, 0) AS n_returns, coalesce(h.refund_total, 0) AS refund_total, coalesce(w.n_reviews, 0) AS n_reviews, w.mean_rating
FROM customers c LEFT JOIN zip_areas z ON z.zip = c.zip LEFT JOIN h ON h.customer_id = c.customer_id LEFT JOIN w ON w.customer_id = c.customer_id
