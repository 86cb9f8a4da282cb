-- Net revenue against list prices in force on the order day, per year and product category.
-- Reference SQL (DuckDB) over the source tables, each registered as a view under its name.
WITH fact AS (SELECT * FROM {standard_fact}),
priced AS (SELECT f.*, coalesce(
             (SELECT arg_max(list_price, (modified_at, list_price)) FROM product p
              WHERE p.product_id = f.product_id AND CAST(p.modified_at AS DATE) <= f.order_date),
             (SELECT arg_min(list_price, (modified_at, list_price)) FROM product p
              WHERE p.product_id = f.product_id)) AS price
           FROM fact f),
current_rows AS (SELECT * FROM (SELECT DISTINCT * FROM product)
       QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY modified_at DESC NULLS LAST) = 1),
named AS (SELECT p.product_id, coalesce(sub.name, 'Sem Subcategoria') AS subcategory,
                 coalesce(top.name, 'Sem Categoria') AS category
          FROM current_rows p LEFT JOIN product_category sub ON sub.category_id = p.subcategory_id
          LEFT JOIN product_category top ON top.category_id = sub.parent_id),
sums AS (SELECT CAST(year(order_date) AS INT) AS year, category, subcategory, CAST(sum(quantity) AS BIGINT) AS quantity,
                CAST(sum(quantity * price) AS DECIMAL(29,4)) AS list_revenue,
                CAST(sum(net_revenue) AS DECIMAL(29,4)) AS net_revenue
         FROM priced JOIN named USING (product_id) GROUP BY ALL)
SELECT *, CASE WHEN list_revenue <> 0 THEN CAST(((CAST(net_revenue * 10000 AS HUGEINT) * 20000
         + CAST(list_revenue * 10000 AS HUGEINT)) // (2 * CAST(list_revenue * 10000 AS HUGEINT))) * 0.01 AS DECIMAL(20,2)) END AS realization_pct
FROM sums
