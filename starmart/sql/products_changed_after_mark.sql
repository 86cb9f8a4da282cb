-- Product rows changed after 2013-01-01 with subcategory and category names.
-- Reference SQL (DuckDB) over the source tables, each registered as a view under its name.
SELECT p.product_id, p.modified_at, p.name AS product_name, p.product_number, coalesce(p.color, 'N/A') AS color,
       coalesce(p.size, 'N/A') AS size, coalesce(p.class, 'N/A') AS class, coalesce(p.product_line, 'N/A') AS product_line,
       p.weight, p.list_price, p.standard_cost, coalesce(sub.name, 'Sem Subcategoria') AS subcategory,
       coalesce(top.name, 'Sem Categoria') AS category, p.sell_start, p.sell_end
FROM (SELECT DISTINCT * FROM product) p
LEFT JOIN product_category sub ON sub.category_id = p.subcategory_id
LEFT JOIN product_category top ON top.category_id = sub.parent_id
WHERE p.modified_at > TIMESTAMP '2013-01-01 00:00:00'
