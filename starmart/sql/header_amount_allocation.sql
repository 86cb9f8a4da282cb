-- Each current line's share of its order's freight and tax.
-- Reference SQL (DuckDB) over the source tables, each registered as a view under its name.
WITH 
ll AS (SELECT * FROM (SELECT DISTINCT * FROM order_line)
       QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY modified_at DESC NULLS LAST) = 1),
hl AS (SELECT * FROM (SELECT DISTINCT * FROM order_header)
       QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY modified_at DESC NULLS LAST) = 1),
pl AS (SELECT * FROM (SELECT DISTINCT * FROM product)
       QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY modified_at DESC NULLS LAST) = 1),
tl AS (SELECT * FROM (SELECT DISTINCT * FROM territory)
       QUALIFY row_number() OVER (PARTITION BY territory_id ORDER BY modified_at DESC NULLS LAST) = 1),
ol AS (SELECT * FROM (SELECT DISTINCT * FROM special_offer)
       QUALIFY row_number() OVER (PARTITION BY offer_id ORDER BY modified_at DESC NULLS LAST) = 1),
j AS (SELECT ll.line_id, ll.order_id, ll.line_total, hl.subtotal, hl.freight, hl.tax FROM ll JOIN hl USING (order_id))
SELECT line_id, order_id, CASE WHEN subtotal = 0 THEN NULL ELSE CAST(CAST(sign(((CASE WHEN subtotal = 0 THEN NULL ELSE sign(CAST((freight) * 10000 AS HUGEINT)) * ((2 * abs(CAST((freight) * 10000 AS HUGEINT)) * 1000000000000 + CAST((subtotal) * 10000 AS HUGEINT)) // (2 * CAST((subtotal) * 10000 AS HUGEINT))) END) * CAST(line_total * 1000000 AS HUGEINT))) * ((2 * abs(((CASE WHEN subtotal = 0 THEN NULL ELSE sign(CAST((freight) * 10000 AS HUGEINT)) * ((2 * abs(CAST((freight) * 10000 AS HUGEINT)) * 1000000000000 + CAST((subtotal) * 10000 AS HUGEINT)) // (2 * CAST((subtotal) * 10000 AS HUGEINT))) END) * CAST(line_total * 1000000 AS HUGEINT))) + 100000000000000) // 200000000000000) AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(19,4)) END AS freight, CASE WHEN subtotal = 0 THEN NULL ELSE CAST(CAST(sign(((CASE WHEN subtotal = 0 THEN NULL ELSE sign(CAST((tax) * 10000 AS HUGEINT)) * ((2 * abs(CAST((tax) * 10000 AS HUGEINT)) * 1000000000000 + CAST((subtotal) * 10000 AS HUGEINT)) // (2 * CAST((subtotal) * 10000 AS HUGEINT))) END) * CAST(line_total * 1000000 AS HUGEINT))) * ((2 * abs(((CASE WHEN subtotal = 0 THEN NULL ELSE sign(CAST((tax) * 10000 AS HUGEINT)) * ((2 * abs(CAST((tax) * 10000 AS HUGEINT)) * 1000000000000 + CAST((subtotal) * 10000 AS HUGEINT)) // (2 * CAST((subtotal) * 10000 AS HUGEINT))) END) * CAST(line_total * 1000000 AS HUGEINT))) + 100000000000000) // 200000000000000) AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(19,4)) END AS tax FROM j
