-- Source keys held by two or more rows.
-- Reference SQL (DuckDB) over the source tables, each registered as a view under its name.
SELECT 'product_category' AS table_name, CAST(category_id AS BIGINT) AS key_value, count(*) AS rows, count(DISTINCT t) AS distinct_rows FROM product_category AS t GROUP BY category_id HAVING count(*) > 1
UNION ALL
SELECT 'product' AS table_name, CAST(product_id AS BIGINT) AS key_value, count(*) AS rows, count(DISTINCT t) AS distinct_rows FROM product AS t GROUP BY product_id HAVING count(*) > 1
UNION ALL
SELECT 'territory' AS table_name, CAST(territory_id AS BIGINT) AS key_value, count(*) AS rows, count(DISTINCT t) AS distinct_rows FROM territory AS t GROUP BY territory_id HAVING count(*) > 1
UNION ALL
SELECT 'special_offer' AS table_name, CAST(offer_id AS BIGINT) AS key_value, count(*) AS rows, count(DISTINCT t) AS distinct_rows FROM special_offer AS t GROUP BY offer_id HAVING count(*) > 1
UNION ALL
SELECT 'person' AS table_name, CAST(entity_id AS BIGINT) AS key_value, count(*) AS rows, count(DISTINCT t) AS distinct_rows FROM person AS t GROUP BY entity_id HAVING count(*) > 1
UNION ALL
SELECT 'person_contact' AS table_name, CAST(entity_id AS BIGINT) AS key_value, count(*) AS rows, count(DISTINCT t) AS distinct_rows FROM person_contact AS t GROUP BY entity_id HAVING count(*) > 1
UNION ALL
SELECT 'address' AS table_name, CAST(address_id AS BIGINT) AS key_value, count(*) AS rows, count(DISTINCT t) AS distinct_rows FROM address AS t GROUP BY address_id HAVING count(*) > 1
UNION ALL
SELECT 'store' AS table_name, CAST(entity_id AS BIGINT) AS key_value, count(*) AS rows, count(DISTINCT t) AS distinct_rows FROM store AS t GROUP BY entity_id HAVING count(*) > 1
UNION ALL
SELECT 'sales_person' AS table_name, CAST(salesperson_id AS BIGINT) AS key_value, count(*) AS rows, count(DISTINCT t) AS distinct_rows FROM sales_person AS t GROUP BY salesperson_id HAVING count(*) > 1
UNION ALL
SELECT 'sales_customer' AS table_name, CAST(customer_id AS BIGINT) AS key_value, count(*) AS rows, count(DISTINCT t) AS distinct_rows FROM sales_customer AS t GROUP BY customer_id HAVING count(*) > 1
UNION ALL
SELECT 'order_header' AS table_name, CAST(order_id AS BIGINT) AS key_value, count(*) AS rows, count(DISTINCT t) AS distinct_rows FROM order_header AS t GROUP BY order_id HAVING count(*) > 1
UNION ALL
SELECT 'order_line' AS table_name, CAST(line_id AS BIGINT) AS key_value, count(*) AS rows, count(DISTINCT t) AS distinct_rows FROM order_line AS t GROUP BY line_id HAVING count(*) > 1
