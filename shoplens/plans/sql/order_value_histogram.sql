-- fifty equal-width bins of paid order value, empty bins included
WITH v AS (SELECT order_id, sum(payment_value) AS x FROM payments GROUP BY order_id),
b AS (SELECT min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 50 AS w FROM v),
c AS (SELECT CASE WHEN b.w > 0 THEN least(CAST(floor((v.x - b.lo) / b.w) AS INTEGER) + 1, 50) ELSE 1 END AS bin, count(*) AS n
      FROM v, b GROUP BY 1)
SELECT CAST(g.bin AS INTEGER) AS bin, b.lo + (g.bin - 1) * b.w AS lower, b.lo + g.bin * b.w AS upper,
       coalesce(c.n, 0) AS n_orders
FROM (SELECT unnest(range(1, 51)) AS bin) g CROSS JOIN b LEFT JOIN c ON c.bin = g.bin
