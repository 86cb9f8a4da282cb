-- Salesperson rows changed after 2013-01-01.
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
        row_mod DESC NULLS LAST, territory_id DESC NULLS LAST) = 1)
SELECT salesperson_id, changed_at, full_name, job_title, territory, region_group, country, quota, bonus, commission
FROM spv WHERE changed_at > TIMESTAMP '2013-01-01 00:00:00'
