-- Not-null and length violations of the dimension rows a full load publishes.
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
spv AS (SELECT sp.salesperson_id, greatest(sp.modified_at, p.modified_at) AS changed_at,
               p.first_name || ' ' || p.last_name AS full_name, sp.job_title, tl.name AS territory,
               tl.region_group, tl.country_code AS country, sp.sales_quota AS quota, sp.bonus,
               sp.commission_pct AS commission, sp.modified_at AS row_mod, sp.territory_id
        FROM (SELECT DISTINCT * FROM sales_person) sp
        JOIN person p ON p.entity_id = sp.salesperson_id
        LEFT JOIN tl ON tl.territory_id = sp.territory_id),
spc AS (SELECT * FROM spv QUALIFY row_number() OVER (PARTITION BY salesperson_id ORDER BY changed_at DESC,
        full_name DESC NULLS LAST, job_title DESC NULLS LAST, territory DESC NULLS LAST, region_group DESC NULLS LAST,
        country DESC NULLS LAST, quota DESC NULLS LAST, bonus DESC NULLS LAST, commission DESC NULLS LAST,
        row_mod DESC NULLS LAST, territory_id DESC NULLS LAST) = 1),
cs AS (SELECT c.*, greatest(c.modified_at, p.modified_at, s.modified_at) AS changed_at,
              p.first_name, p.last_name, s.name AS store_name_raw
       FROM (SELECT DISTINCT * FROM sales_customer) c
       LEFT JOIN person p ON p.entity_id = c.person_id
       LEFT JOIN store s ON s.entity_id = c.store_id
       ),
em AS (SELECT DISTINCT entity_id, value AS email FROM person_contact WHERE contact_type = 'email'),
ph AS (SELECT DISTINCT entity_id, value AS phone FROM person_contact WHERE contact_type = 'phone'),
cv AS (SELECT cs.customer_id, cs.changed_at,
              coalesce(cs.first_name || ' ' || cs.last_name, cs.store_name_raw, 'Desconhecido') AS full_name,
              CASE WHEN cs.person_id IS NOT NULL THEN 'Individual' ELSE 'Loja' END AS customer_type,
              coalesce(cs.store_name_raw, '') AS store_name, em.email, ph.phone, tl.name AS territory,
              tl.region_group, tl.country_code AS country, coalesce(a.state_name, '') AS state, a.city,
              a.postal_code, cs.modified_at AS row_mod, cs.account_number, a.address_id
       FROM cs
       LEFT JOIN em ON em.entity_id = cs.person_id
       LEFT JOIN ph ON ph.entity_id = cs.person_id
       LEFT JOIN address a ON a.entity_id = cs.customer_id
       LEFT JOIN tl ON tl.territory_id = cs.territory_id),
pv AS (SELECT p.product_id, p.modified_at AS changed_at, p.name AS product_name, p.product_number,
              coalesce(p.color, 'N/A') AS color, coalesce(p.size, 'N/A') AS size, p.weight, p.list_price,
              p.standard_cost, coalesce(sub.name, 'Sem Subcategoria') AS subcategory,
              coalesce(top.name, 'Sem Categoria') AS category, coalesce(p.class, 'N/A') AS class,
              coalesce(p.product_line, 'N/A') AS product_line, CAST(p.sell_start AS DATE) AS valid_from
       FROM (SELECT DISTINCT * FROM product) p
       LEFT JOIN product_category sub ON sub.category_id = p.subcategory_id
       LEFT JOIN product_category top ON top.category_id = sub.parent_id),
tdim AS (SELECT name AS territory, country_code AS country, region_group FROM tl),
odim AS (SELECT description, offer_type AS discount_type, category FROM ol),
v AS (SELECT 'dim_product' AS table_name, 'product_name' AS column_name, 'null' AS rule, count(*) FILTER (WHERE product_name IS NULL) AS violations FROM pv
UNION ALL
SELECT 'dim_product', 'product_name', 'too_long', count(*) FILTER (WHERE length(product_name) > 100) FROM pv
UNION ALL
SELECT 'dim_product', 'product_number', 'too_long', count(*) FILTER (WHERE length(product_number) > 50) FROM pv
UNION ALL
SELECT 'dim_product', 'color', 'too_long', count(*) FILTER (WHERE length(color) > 30) FROM pv
UNION ALL
SELECT 'dim_product', 'size', 'too_long', count(*) FILTER (WHERE length(size) > 10) FROM pv
UNION ALL
SELECT 'dim_product', 'subcategory', 'too_long', count(*) FILTER (WHERE length(subcategory) > 100) FROM pv
UNION ALL
SELECT 'dim_product', 'category', 'too_long', count(*) FILTER (WHERE length(category) > 100) FROM pv
UNION ALL
SELECT 'dim_product', 'class', 'too_long', count(*) FILTER (WHERE length(class) > 10) FROM pv
UNION ALL
SELECT 'dim_product', 'product_line', 'too_long', count(*) FILTER (WHERE length(product_line) > 10) FROM pv
UNION ALL
SELECT 'dim_customer', 'full_name', 'too_long', count(*) FILTER (WHERE length(full_name) > 200) FROM cv
UNION ALL
SELECT 'dim_customer', 'customer_type', 'too_long', count(*) FILTER (WHERE length(customer_type) > 20) FROM cv
UNION ALL
SELECT 'dim_customer', 'store_name', 'too_long', count(*) FILTER (WHERE length(store_name) > 100) FROM cv
UNION ALL
SELECT 'dim_customer', 'email', 'too_long', count(*) FILTER (WHERE length(email) > 100) FROM cv
UNION ALL
SELECT 'dim_customer', 'phone', 'too_long', count(*) FILTER (WHERE length(phone) > 25) FROM cv
UNION ALL
SELECT 'dim_customer', 'territory', 'too_long', count(*) FILTER (WHERE length(territory) > 100) FROM cv
UNION ALL
SELECT 'dim_customer', 'region_group', 'too_long', count(*) FILTER (WHERE length(region_group) > 100) FROM cv
UNION ALL
SELECT 'dim_customer', 'country', 'too_long', count(*) FILTER (WHERE length(country) > 10) FROM cv
UNION ALL
SELECT 'dim_customer', 'state', 'too_long', count(*) FILTER (WHERE length(state) > 100) FROM cv
UNION ALL
SELECT 'dim_customer', 'city', 'too_long', count(*) FILTER (WHERE length(city) > 100) FROM cv
UNION ALL
SELECT 'dim_customer', 'postal_code', 'too_long', count(*) FILTER (WHERE length(postal_code) > 20) FROM cv
UNION ALL
SELECT 'dim_salesperson', 'full_name', 'too_long', count(*) FILTER (WHERE length(full_name) > 200) FROM spv
UNION ALL
SELECT 'dim_salesperson', 'job_title', 'too_long', count(*) FILTER (WHERE length(job_title) > 100) FROM spv
UNION ALL
SELECT 'dim_salesperson', 'territory', 'too_long', count(*) FILTER (WHERE length(territory) > 100) FROM spv
UNION ALL
SELECT 'dim_salesperson', 'region_group', 'too_long', count(*) FILTER (WHERE length(region_group) > 100) FROM spv
UNION ALL
SELECT 'dim_salesperson', 'country', 'too_long', count(*) FILTER (WHERE length(country) > 10) FROM spv
UNION ALL
SELECT 'dim_territory' AS table_name, 'territory' AS column_name, 'null' AS rule, count(*) FILTER (WHERE territory IS NULL) AS violations FROM tdim
UNION ALL
SELECT 'dim_territory', 'territory', 'too_long', count(*) FILTER (WHERE length(territory) > 100) FROM tdim
UNION ALL
SELECT 'dim_territory', 'country', 'too_long', count(*) FILTER (WHERE length(country) > 10) FROM tdim
UNION ALL
SELECT 'dim_territory', 'region_group', 'too_long', count(*) FILTER (WHERE length(region_group) > 100) FROM tdim
UNION ALL
SELECT 'dim_promotion', 'description', 'too_long', count(*) FILTER (WHERE length(description) > 255) FROM odim
UNION ALL
SELECT 'dim_promotion', 'discount_type', 'too_long', count(*) FILTER (WHERE length(discount_type) > 100) FROM odim
UNION ALL
SELECT 'dim_promotion', 'category', 'too_long', count(*) FILTER (WHERE length(category) > 100) FROM odim)
SELECT table_name, column_name, rule, CAST(violations AS BIGINT) AS violations FROM v WHERE violations > 0
