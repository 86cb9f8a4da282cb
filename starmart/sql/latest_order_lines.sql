-- The latest row of every order line.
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
SELECT * FROM ll
