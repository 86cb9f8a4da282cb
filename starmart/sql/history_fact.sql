-- The fact after the two-step history load, with the natural keys it points at.
-- Reference SQL (DuckDB) over the source tables, each registered as a view under its name.
WITH
l1 AS (SELECT * FROM (SELECT DISTINCT * FROM order_line WHERE modified_at <= TIMESTAMP '2013-01-01 00:00:00') QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY modified_at DESC NULLS LAST) = 1),
h1 AS (SELECT * FROM (SELECT DISTINCT * FROM order_header WHERE modified_at <= TIMESTAMP '2013-01-01 00:00:00') QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY modified_at DESC NULLS LAST) = 1),
p1 AS (SELECT * FROM (SELECT DISTINCT * FROM product WHERE modified_at <= TIMESTAMP '2013-01-01 00:00:00') QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY modified_at DESC NULLS LAST) = 1),
l2 AS (SELECT * FROM (SELECT DISTINCT * FROM order_line) QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY modified_at DESC NULLS LAST) = 1),
h2 AS (SELECT * FROM (SELECT DISTINCT * FROM order_header) QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY modified_at DESC NULLS LAST) = 1),
p2 AS (SELECT * FROM (SELECT DISTINCT * FROM product) QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY modified_at DESC NULLS LAST) = 1),
pairs1 AS (SELECT l.line_id, l.order_id, l.product_id, l.quantity, l.unit_price, l.unit_price_discount AS discount,
                  l.line_total, CAST(h.order_date AS DATE) AS order_date, h.customer_id, h.subtotal, h.freight, h.tax,
                  p.standard_cost, greatest(l.modified_at, h.modified_at) AS stamp
           FROM l1 l JOIN h1 h USING (order_id) JOIN p1 p USING (product_id)),
acc1 AS (SELECT * FROM pairs1 WHERE order_date BETWEEN DATE '2011-01-01' AND DATE '2014-12-31'
         AND customer_id IN (SELECT customer_id FROM sales_customer WHERE modified_at <= TIMESTAMP '2013-01-01 00:00:00')),
pairs2 AS (SELECT l.line_id, l.order_id, l.product_id, l.quantity, l.unit_price, l.unit_price_discount AS discount,
                  l.line_total, CAST(h.order_date AS DATE) AS order_date, h.customer_id, h.subtotal, h.freight, h.tax,
                  p.standard_cost, greatest(l.modified_at, h.modified_at) AS stamp
           FROM l2 l JOIN h2 h USING (order_id) JOIN p2 p USING (product_id)
           WHERE greatest(l.modified_at, h.modified_at) > (SELECT max(stamp) FROM acc1)),
acc2 AS (SELECT * FROM pairs2 WHERE order_date BETWEEN DATE '2011-01-01' AND DATE '2014-12-31'
         AND customer_id IN (SELECT customer_id FROM sales_customer)),
fact AS (
  SELECT a.line_id, a.order_id, a.customer_id, a.product_id,
         coalesce(b.quantity, a.quantity) AS quantity, coalesce(b.unit_price, a.unit_price) AS unit_price,
         CAST(round(coalesce(b.line_total, a.line_total), 4) AS DECIMAL(19,4)) AS net_revenue,
         a.standard_cost, a.discount, CASE WHEN a.subtotal = 0 THEN NULL ELSE CAST(CAST(sign(((CASE WHEN a.subtotal = 0 THEN NULL ELSE sign(CAST((a.freight) * 10000 AS HUGEINT)) * ((2 * abs(CAST((a.freight) * 10000 AS HUGEINT)) * 1000000000000 + CAST((a.subtotal) * 10000 AS HUGEINT)) // (2 * CAST((a.subtotal) * 10000 AS HUGEINT))) END) * CAST(a.line_total * 1000000 AS HUGEINT))) * ((2 * abs(((CASE WHEN a.subtotal = 0 THEN NULL ELSE sign(CAST((a.freight) * 10000 AS HUGEINT)) * ((2 * abs(CAST((a.freight) * 10000 AS HUGEINT)) * 1000000000000 + CAST((a.subtotal) * 10000 AS HUGEINT)) // (2 * CAST((a.subtotal) * 10000 AS HUGEINT))) END) * CAST(a.line_total * 1000000 AS HUGEINT))) + 100000000000000) // 200000000000000) AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(19,4)) END AS freight,
         b.line_id IS NOT NULL AS updated
  FROM acc1 a LEFT JOIN acc2 b USING (line_id)
  UNION ALL
  SELECT b.line_id, b.order_id, b.customer_id, b.product_id, b.quantity, b.unit_price,
         CAST(round(b.line_total, 4) AS DECIMAL(19,4)), b.standard_cost, b.discount,
         CASE WHEN b.subtotal = 0 THEN NULL ELSE CAST(CAST(sign(((CASE WHEN b.subtotal = 0 THEN NULL ELSE sign(CAST((b.freight) * 10000 AS HUGEINT)) * ((2 * abs(CAST((b.freight) * 10000 AS HUGEINT)) * 1000000000000 + CAST((b.subtotal) * 10000 AS HUGEINT)) // (2 * CAST((b.subtotal) * 10000 AS HUGEINT))) END) * CAST(b.line_total * 1000000 AS HUGEINT))) * ((2 * abs(((CASE WHEN b.subtotal = 0 THEN NULL ELSE sign(CAST((b.freight) * 10000 AS HUGEINT)) * ((2 * abs(CAST((b.freight) * 10000 AS HUGEINT)) * 1000000000000 + CAST((b.subtotal) * 10000 AS HUGEINT)) // (2 * CAST((b.subtotal) * 10000 AS HUGEINT))) END) * CAST(b.line_total * 1000000 AS HUGEINT))) + 100000000000000) // 200000000000000) AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(19,4)) END, FALSE
  FROM acc2 b WHERE b.line_id NOT IN (SELECT line_id FROM acc1))
SELECT line_id, order_id, customer_id, product_id, quantity, unit_price, net_revenue, standard_cost, discount FROM fact
