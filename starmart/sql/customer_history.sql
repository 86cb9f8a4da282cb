-- Type 2 customer history of the standard load.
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
r AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC NULLS LAST, full_name DESC NULLS LAST, customer_type DESC NULLS LAST, store_name DESC NULLS LAST, email DESC NULLS LAST, phone DESC NULLS LAST, territory DESC NULLS LAST, region_group DESC NULLS LAST, country DESC NULLS LAST, state DESC NULLS LAST, city DESC NULLS LAST, postal_code DESC NULLS LAST, row_mod DESC NULLS LAST, account_number DESC NULLS LAST, address_id DESC NULLS LAST) = 1 AS is_current,
             row_number() OVER (ORDER BY customer_id, changed_at ASC NULLS FIRST, full_name ASC NULLS FIRST, customer_type ASC NULLS FIRST, store_name ASC NULLS FIRST, email ASC NULLS FIRST, phone ASC NULLS FIRST, territory ASC NULLS FIRST, region_group ASC NULLS FIRST, country ASC NULLS FIRST, state ASC NULLS FIRST, city ASC NULLS FIRST, postal_code ASC NULLS FIRST, row_mod ASC NULLS FIRST, account_number ASC NULLS FIRST, address_id ASC NULLS FIRST) AS customer_sk
      FROM cv)
SELECT customer_id, full_name, customer_type, store_name, email, phone, territory, region_group, country, state, city, postal_code, DATE '2017-01-01' AS valid_from,
       CASE WHEN is_current THEN NULL ELSE DATE '2017-01-01' END AS valid_to, is_current,
       CAST(customer_sk AS BIGINT) AS customer_sk FROM r
