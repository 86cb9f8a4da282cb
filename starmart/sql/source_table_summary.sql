-- Rows, distinct rows and distinct first-column keys per source table.
-- Reference SQL (DuckDB) over the source tables, each registered as a view under its name.
SELECT 'product_category' AS table_name, (SELECT count(*) FROM product_category) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM product_category)) AS distinct_rows, (SELECT count(DISTINCT category_id) FROM product_category) AS keys
UNION ALL
SELECT 'product' AS table_name, (SELECT count(*) FROM product) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM product)) AS distinct_rows, (SELECT count(DISTINCT product_id) FROM product) AS keys
UNION ALL
SELECT 'territory' AS table_name, (SELECT count(*) FROM territory) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM territory)) AS distinct_rows, (SELECT count(DISTINCT territory_id) FROM territory) AS keys
UNION ALL
SELECT 'special_offer' AS table_name, (SELECT count(*) FROM special_offer) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM special_offer)) AS distinct_rows, (SELECT count(DISTINCT offer_id) FROM special_offer) AS keys
UNION ALL
SELECT 'person' AS table_name, (SELECT count(*) FROM person) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM person)) AS distinct_rows, (SELECT count(DISTINCT entity_id) FROM person) AS keys
UNION ALL
SELECT 'person_contact' AS table_name, (SELECT count(*) FROM person_contact) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM person_contact)) AS distinct_rows, (SELECT count(DISTINCT entity_id) FROM person_contact) AS keys
UNION ALL
SELECT 'address' AS table_name, (SELECT count(*) FROM address) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM address)) AS distinct_rows, (SELECT count(DISTINCT address_id) FROM address) AS keys
UNION ALL
SELECT 'store' AS table_name, (SELECT count(*) FROM store) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM store)) AS distinct_rows, (SELECT count(DISTINCT entity_id) FROM store) AS keys
UNION ALL
SELECT 'sales_person' AS table_name, (SELECT count(*) FROM sales_person) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM sales_person)) AS distinct_rows, (SELECT count(DISTINCT salesperson_id) FROM sales_person) AS keys
UNION ALL
SELECT 'sales_customer' AS table_name, (SELECT count(*) FROM sales_customer) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM sales_customer)) AS distinct_rows, (SELECT count(DISTINCT customer_id) FROM sales_customer) AS keys
UNION ALL
SELECT 'order_header' AS table_name, (SELECT count(*) FROM order_header) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM order_header)) AS distinct_rows, (SELECT count(DISTINCT order_id) FROM order_header) AS keys
UNION ALL
SELECT 'order_line' AS table_name, (SELECT count(*) FROM order_line) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM order_line)) AS distinct_rows, (SELECT count(DISTINCT line_id) FROM order_line) AS keys
