-- Line and header pairs changed after 2013-01-01, with product cost.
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
       QUALIFY row_number() OVER (PARTITION BY offer_id ORDER BY modified_at DESC NULLS LAST) = 1)
SELECT l.line_id, l.order_id, CAST(h.order_date AS DATE) AS order_date, h.customer_id, h.salesperson_id, h.territory_id,
       l.product_id, l.offer_id, l.quantity, l.unit_price, l.unit_price_discount AS discount, l.line_total,
       pl.standard_cost, h.subtotal, h.freight, h.tax, greatest(l.modified_at, h.modified_at) AS changed_at
FROM (SELECT DISTINCT * FROM order_line) l
JOIN (SELECT DISTINCT * FROM order_header) h USING (order_id)
JOIN pl USING (product_id)
WHERE greatest(l.modified_at, h.modified_at) > TIMESTAMP '2013-01-01 00:00:00'
