-- Orphan rows and values of each source reference.
-- Reference SQL (DuckDB) over the source tables, each registered as a view under its name.
SELECT 'order_line.order_id' AS child, count(*) AS orphan_rows, count(DISTINCT order_id) AS orphan_values FROM order_line WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM order_header WHERE order_id IS NOT NULL)
UNION ALL
SELECT 'order_line.product_id' AS child, count(*) AS orphan_rows, count(DISTINCT product_id) AS orphan_values FROM order_line WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM product WHERE product_id IS NOT NULL)
UNION ALL
SELECT 'order_line.offer_id' AS child, count(*) AS orphan_rows, count(DISTINCT offer_id) AS orphan_values FROM order_line WHERE offer_id IS NOT NULL AND offer_id NOT IN (SELECT offer_id FROM special_offer WHERE offer_id IS NOT NULL)
UNION ALL
SELECT 'order_header.customer_id' AS child, count(*) AS orphan_rows, count(DISTINCT customer_id) AS orphan_values FROM order_header WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM sales_customer WHERE customer_id IS NOT NULL)
UNION ALL
SELECT 'order_header.salesperson_id' AS child, count(*) AS orphan_rows, count(DISTINCT salesperson_id) AS orphan_values FROM order_header WHERE salesperson_id IS NOT NULL AND salesperson_id NOT IN (SELECT salesperson_id FROM sales_person WHERE salesperson_id IS NOT NULL)
UNION ALL
SELECT 'order_header.territory_id' AS child, count(*) AS orphan_rows, count(DISTINCT territory_id) AS orphan_values FROM order_header WHERE territory_id IS NOT NULL AND territory_id NOT IN (SELECT territory_id FROM territory WHERE territory_id IS NOT NULL)
UNION ALL
SELECT 'sales_customer.territory_id' AS child, count(*) AS orphan_rows, count(DISTINCT territory_id) AS orphan_values FROM sales_customer WHERE territory_id IS NOT NULL AND territory_id NOT IN (SELECT territory_id FROM territory WHERE territory_id IS NOT NULL)
UNION ALL
SELECT 'sales_person.territory_id' AS child, count(*) AS orphan_rows, count(DISTINCT territory_id) AS orphan_values FROM sales_person WHERE territory_id IS NOT NULL AND territory_id NOT IN (SELECT territory_id FROM territory WHERE territory_id IS NOT NULL)
UNION ALL
SELECT 'sales_customer.person_id' AS child, count(*) AS orphan_rows, count(DISTINCT person_id) AS orphan_values FROM sales_customer WHERE person_id IS NOT NULL AND person_id NOT IN (SELECT entity_id FROM person WHERE entity_id IS NOT NULL)
UNION ALL
SELECT 'sales_customer.store_id' AS child, count(*) AS orphan_rows, count(DISTINCT store_id) AS orphan_values FROM sales_customer WHERE store_id IS NOT NULL AND store_id NOT IN (SELECT entity_id FROM store WHERE entity_id IS NOT NULL)
UNION ALL
SELECT 'product.subcategory_id' AS child, count(*) AS orphan_rows, count(DISTINCT subcategory_id) AS orphan_values FROM product WHERE subcategory_id IS NOT NULL AND subcategory_id NOT IN (SELECT category_id FROM product_category WHERE category_id IS NOT NULL)
