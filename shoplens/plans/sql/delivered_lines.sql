-- distinct lines of delivered training orders with gross, cost and profit
WITH o AS (SELECT DISTINCT order_id, order_date, customer_id FROM shop_orders
           WHERE order_status = 'delivered' AND order_date <= DATE '2021-12-31'),
     l AS (SELECT DISTINCT * FROM order_lines)
SELECT l.order_id, l.line_no, l.product_id, o.customer_id, o.order_date, l.quantity, l.unit_price, l.discount_amount,
       l.promo_id, l.promo_id_2, l.quantity * l.unit_price AS gross, l.quantity * p.cogs AS cogs,
       l.quantity * l.unit_price - l.quantity * p.cogs AS profit
FROM l JOIN o USING (order_id) JOIN products p USING (product_id)
