-- Fact lines with the product, customer and salesperson rows in force on their order day, or the first ones if all are later.
-- Reference SQL (DuckDB) over the source tables, each registered as a view under its name.
WITH fact AS (SELECT line_id, order_date, product_id, customer_id, salesperson_id FROM {standard_fact}),
bound AS (SELECT f.*,
    coalesce((SELECT max(modified_at) FROM product r WHERE r.product_id = f.product_id AND CAST(modified_at AS DATE) <= order_date),
             (SELECT min(modified_at) FROM product r WHERE r.product_id = f.product_id)) AS product_row_at,
    coalesce((SELECT max(modified_at) FROM sales_customer r WHERE r.customer_id = f.customer_id AND CAST(modified_at AS DATE) <= order_date),
             (SELECT min(modified_at) FROM sales_customer r WHERE r.customer_id = f.customer_id)) AS customer_row_at,
    coalesce((SELECT max(modified_at) FROM sales_person r WHERE r.salesperson_id = f.salesperson_id AND CAST(modified_at AS DATE) <= order_date),
             (SELECT min(modified_at) FROM sales_person r WHERE r.salesperson_id = f.salesperson_id)) AS salesperson_row_at
  FROM fact f),
places AS (SELECT territory_id, name FROM (SELECT DISTINCT * FROM territory)
       QUALIFY row_number() OVER (PARTITION BY territory_id ORDER BY modified_at DESC NULLS LAST) = 1)
SELECT line_id, order_date, product_row_at, p.list_price, customer_row_at, t.name AS customer_territory, salesperson_row_at,
       s.sales_quota AS quota
FROM bound b
JOIN (SELECT DISTINCT product_id, modified_at, list_price FROM product) p ON p.product_id = b.product_id AND p.modified_at = product_row_at
JOIN (SELECT DISTINCT customer_id, modified_at, territory_id FROM sales_customer) c
  ON c.customer_id = b.customer_id AND c.modified_at = customer_row_at
LEFT JOIN places t ON t.territory_id = c.territory_id
LEFT JOIN (SELECT DISTINCT salesperson_id, modified_at, sales_quota FROM sales_person) s
  ON s.salesperson_id = b.salesperson_id AND s.modified_at = salesperson_row_at
