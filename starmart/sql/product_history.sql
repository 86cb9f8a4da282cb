-- Type 2 product history of the standard load, keys numbered by product, stamp and attributes.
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
pv AS (SELECT p.product_id, p.modified_at AS changed_at, p.name AS product_name, p.product_number,
              coalesce(p.color, 'N/A') AS color, coalesce(p.size, 'N/A') AS size, p.weight, p.list_price,
              p.standard_cost, coalesce(sub.name, 'Sem Subcategoria') AS subcategory,
              coalesce(top.name, 'Sem Categoria') AS category, coalesce(p.class, 'N/A') AS class,
              coalesce(p.product_line, 'N/A') AS product_line, CAST(p.sell_start AS DATE) AS valid_from
       FROM (SELECT DISTINCT * FROM product) p
       LEFT JOIN product_category sub ON sub.category_id = p.subcategory_id
       LEFT JOIN product_category top ON top.category_id = sub.parent_id),
r AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY changed_at DESC NULLS LAST, product_name DESC NULLS LAST, product_number DESC NULLS LAST, color DESC NULLS LAST, size DESC NULLS LAST, weight DESC NULLS LAST, list_price DESC NULLS LAST, standard_cost DESC NULLS LAST, subcategory DESC NULLS LAST, category DESC NULLS LAST, class DESC NULLS LAST, product_line DESC NULLS LAST) = 1 AS is_current,
             row_number() OVER (ORDER BY product_id, changed_at NULLS FIRST, product_name ASC NULLS FIRST, product_number ASC NULLS FIRST, color ASC NULLS FIRST, size ASC NULLS FIRST, weight ASC NULLS FIRST, list_price ASC NULLS FIRST, standard_cost ASC NULLS FIRST, subcategory ASC NULLS FIRST, category ASC NULLS FIRST, class ASC NULLS FIRST, product_line ASC NULLS FIRST) AS product_sk
      FROM pv)
SELECT product_id, changed_at AS modified_at, product_name, product_number, color, size, weight, list_price, standard_cost, subcategory, category, class, product_line,
       valid_from, CASE WHEN is_current THEN NULL ELSE DATE '2017-01-01' END AS valid_to, is_current,
       CAST(product_sk AS BIGINT) AS product_sk FROM r
