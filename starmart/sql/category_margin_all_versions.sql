-- Category margin after the history load over every product version.
-- Reference SQL (DuckDB) over the source tables, each registered as a view under its name.
WITH
t1 AS (SELECT * FROM (SELECT DISTINCT * FROM territory WHERE modified_at <= TIMESTAMP '2013-01-01 00:00:00') QUALIFY row_number() OVER (PARTITION BY territory_id ORDER BY modified_at DESC NULLS LAST) = 1),
spv1 AS (SELECT sp.salesperson_id, greatest(sp.modified_at, p.modified_at) AS changed_at,
                  p.first_name || ' ' || p.last_name AS full_name, sp.job_title, t1.name AS territory,
                  t1.region_group, t1.country_code AS country, sp.sales_quota AS quota, sp.bonus,
                  sp.commission_pct AS commission, sp.modified_at AS row_mod, sp.territory_id
           FROM (SELECT DISTINCT * FROM sales_person WHERE modified_at <= TIMESTAMP '2013-01-01 00:00:00') sp
           JOIN (SELECT DISTINCT * FROM person WHERE modified_at <= TIMESTAMP '2013-01-01 00:00:00') p ON p.entity_id = sp.salesperson_id
           LEFT JOIN t1 ON t1.territory_id = sp.territory_id),
t2 AS (SELECT * FROM (SELECT DISTINCT * FROM territory) QUALIFY row_number() OVER (PARTITION BY territory_id ORDER BY modified_at DESC NULLS LAST) = 1),
spv2 AS (SELECT sp.salesperson_id, greatest(sp.modified_at, p.modified_at) AS changed_at,
                  p.first_name || ' ' || p.last_name AS full_name, sp.job_title, t2.name AS territory,
                  t2.region_group, t2.country_code AS country, sp.sales_quota AS quota, sp.bonus,
                  sp.commission_pct AS commission, sp.modified_at AS row_mod, sp.territory_id
           FROM (SELECT DISTINCT * FROM sales_person) sp
           JOIN (SELECT DISTINCT * FROM person) p ON p.entity_id = sp.salesperson_id
           LEFT JOIN t2 ON t2.territory_id = sp.territory_id),
sp_all AS (
  SELECT *, 1 AS batch, DATE '2013-01-02' AS load_day FROM spv1
  UNION ALL
  SELECT *, 2 AS batch, DATE '2017-01-01' AS load_day FROM spv2 WHERE changed_at > (SELECT max(changed_at) FROM spv1)),
sp_hist AS (
  SELECT *,
         row_number() OVER (PARTITION BY salesperson_id ORDER BY changed_at DESC NULLS LAST, full_name DESC NULLS LAST, job_title DESC NULLS LAST, territory DESC NULLS LAST, region_group DESC NULLS LAST, country DESC NULLS LAST, quota DESC NULLS LAST, bonus DESC NULLS LAST, commission DESC NULLS LAST, row_mod DESC NULLS LAST, territory_id DESC NULLS LAST) = 1 AS is_current,
         row_number() OVER (PARTITION BY salesperson_id, batch ORDER BY changed_at DESC NULLS LAST, full_name DESC NULLS LAST, job_title DESC NULLS LAST, territory DESC NULLS LAST, region_group DESC NULLS LAST, country DESC NULLS LAST, quota DESC NULLS LAST, bonus DESC NULLS LAST, commission DESC NULLS LAST, row_mod DESC NULLS LAST, territory_id DESC NULLS LAST) = 1 AS last_in_batch,
         CASE WHEN batch = 1 THEN row_number() OVER (PARTITION BY batch ORDER BY salesperson_id, changed_at ASC NULLS FIRST, full_name ASC NULLS FIRST, job_title ASC NULLS FIRST, territory ASC NULLS FIRST, region_group ASC NULLS FIRST, country ASC NULLS FIRST, quota ASC NULLS FIRST, bonus ASC NULLS FIRST, commission ASC NULLS FIRST, row_mod ASC NULLS FIRST, territory_id ASC NULLS FIRST)
              ELSE (SELECT count(*) FROM spv1) + row_number() OVER (PARTITION BY batch ORDER BY salesperson_id, changed_at ASC NULLS FIRST, full_name ASC NULLS FIRST, job_title ASC NULLS FIRST, territory ASC NULLS FIRST, region_group ASC NULLS FIRST, country ASC NULLS FIRST, quota ASC NULLS FIRST, bonus ASC NULLS FIRST, commission ASC NULLS FIRST, row_mod ASC NULLS FIRST, territory_id ASC NULLS FIRST)
         END AS sk
  FROM sp_all),
sp_dim AS (
  SELECT *, load_day AS valid_from,
         CASE WHEN is_current THEN NULL WHEN last_in_batch THEN DATE '2017-01-01' ELSE load_day END AS valid_to
  FROM sp_hist),
pv1 AS (SELECT p.product_id, p.modified_at AS changed_at, p.name AS product_name, p.product_number,
                 coalesce(p.color, 'N/A') AS color, coalesce(p.size, 'N/A') AS size, p.weight, p.list_price,
                 p.standard_cost, coalesce(sub.name, 'Sem Subcategoria') AS subcategory,
                 coalesce(top.name, 'Sem Categoria') AS category, coalesce(p.class, 'N/A') AS class,
                 coalesce(p.product_line, 'N/A') AS product_line
          FROM (SELECT DISTINCT * FROM product WHERE modified_at <= TIMESTAMP '2013-01-01 00:00:00') p
          LEFT JOIN (SELECT DISTINCT * FROM product_category WHERE modified_at <= TIMESTAMP '2013-01-01 00:00:00') sub ON sub.category_id = p.subcategory_id
          LEFT JOIN (SELECT DISTINCT * FROM product_category WHERE modified_at <= TIMESTAMP '2013-01-01 00:00:00') top ON top.category_id = sub.parent_id),
pv2 AS (SELECT p.product_id, p.modified_at AS changed_at, p.name AS product_name, p.product_number,
                 coalesce(p.color, 'N/A') AS color, coalesce(p.size, 'N/A') AS size, p.weight, p.list_price,
                 p.standard_cost, coalesce(sub.name, 'Sem Subcategoria') AS subcategory,
                 coalesce(top.name, 'Sem Categoria') AS category, coalesce(p.class, 'N/A') AS class,
                 coalesce(p.product_line, 'N/A') AS product_line
          FROM (SELECT DISTINCT * FROM product) p
          LEFT JOIN (SELECT DISTINCT * FROM product_category) sub ON sub.category_id = p.subcategory_id
          LEFT JOIN (SELECT DISTINCT * FROM product_category) top ON top.category_id = sub.parent_id),
pr_all AS (
  SELECT *, 1 AS batch, DATE '2013-01-02' AS load_day FROM pv1
  UNION ALL
  SELECT *, 2 AS batch, DATE '2017-01-01' AS load_day FROM pv2 WHERE changed_at > (SELECT max(changed_at) FROM pv1)),
pr_hist AS (
  SELECT *,
         row_number() OVER (PARTITION BY product_id ORDER BY changed_at DESC NULLS LAST, product_name DESC NULLS LAST, product_number DESC NULLS LAST, color DESC NULLS LAST, size DESC NULLS LAST, weight DESC NULLS LAST, list_price DESC NULLS LAST, standard_cost DESC NULLS LAST, subcategory DESC NULLS LAST, category DESC NULLS LAST, class DESC NULLS LAST, product_line DESC NULLS LAST) = 1 AS is_current,
         row_number() OVER (PARTITION BY product_id, batch ORDER BY changed_at DESC NULLS LAST, product_name DESC NULLS LAST, product_number DESC NULLS LAST, color DESC NULLS LAST, size DESC NULLS LAST, weight DESC NULLS LAST, list_price DESC NULLS LAST, standard_cost DESC NULLS LAST, subcategory DESC NULLS LAST, category DESC NULLS LAST, class DESC NULLS LAST, product_line DESC NULLS LAST) = 1 AS last_in_batch,
         CASE WHEN batch = 1 THEN row_number() OVER (PARTITION BY batch ORDER BY product_id, changed_at ASC NULLS FIRST, product_name ASC NULLS FIRST, product_number ASC NULLS FIRST, color ASC NULLS FIRST, size ASC NULLS FIRST, weight ASC NULLS FIRST, list_price ASC NULLS FIRST, standard_cost ASC NULLS FIRST, subcategory ASC NULLS FIRST, category ASC NULLS FIRST, class ASC NULLS FIRST, product_line ASC NULLS FIRST)
              ELSE (SELECT count(*) FROM pv1) + row_number() OVER (PARTITION BY batch ORDER BY product_id, changed_at ASC NULLS FIRST, product_name ASC NULLS FIRST, product_number ASC NULLS FIRST, color ASC NULLS FIRST, size ASC NULLS FIRST, weight ASC NULLS FIRST, list_price ASC NULLS FIRST, standard_cost ASC NULLS FIRST, subcategory ASC NULLS FIRST, category ASC NULLS FIRST, class ASC NULLS FIRST, product_line ASC NULLS FIRST)
         END AS sk
  FROM pr_all),
pr_dim AS (
  SELECT *, load_day AS valid_from,
         CASE WHEN is_current THEN NULL WHEN last_in_batch THEN DATE '2017-01-01' ELSE load_day END AS valid_to
  FROM pr_hist),
ct1 AS (SELECT * FROM (SELECT DISTINCT * FROM territory WHERE modified_at <= TIMESTAMP '2013-01-01 00:00:00') QUALIFY row_number() OVER (PARTITION BY territory_id ORDER BY modified_at DESC NULLS LAST) = 1),
cs1 AS (SELECT c.*, greatest(c.modified_at, p.modified_at, s.modified_at) AS changed_at, p.first_name, p.last_name,
                 s.name AS store_name_raw
          FROM (SELECT DISTINCT * FROM sales_customer WHERE modified_at <= TIMESTAMP '2013-01-01 00:00:00') c
          LEFT JOIN (SELECT DISTINCT * FROM person WHERE modified_at <= TIMESTAMP '2013-01-01 00:00:00') p ON p.entity_id = c.person_id
          LEFT JOIN (SELECT DISTINCT * FROM store WHERE modified_at <= TIMESTAMP '2013-01-01 00:00:00') s ON s.entity_id = c.store_id),
em1 AS (SELECT DISTINCT entity_id, value AS email FROM (SELECT DISTINCT * FROM person_contact WHERE modified_at <= TIMESTAMP '2013-01-01 00:00:00') WHERE contact_type = 'email'),
ph1 AS (SELECT DISTINCT entity_id, value AS phone FROM (SELECT DISTINCT * FROM person_contact WHERE modified_at <= TIMESTAMP '2013-01-01 00:00:00') WHERE contact_type = 'phone'),
cv1 AS (SELECT cs.customer_id, cs.changed_at,
                 coalesce(cs.first_name || ' ' || cs.last_name, cs.store_name_raw, 'Desconhecido') AS full_name,
                 CASE WHEN cs.person_id IS NOT NULL THEN 'Individual' ELSE 'Loja' END AS customer_type,
                 coalesce(cs.store_name_raw, '') AS store_name, em.email, ph.phone, ct1.name AS territory,
                 ct1.region_group, ct1.country_code AS country, coalesce(a.state_name, '') AS state, a.city,
                 a.postal_code, cs.modified_at AS row_mod, cs.account_number, a.address_id
          FROM cs1 cs
          LEFT JOIN em1 em ON em.entity_id = cs.person_id
          LEFT JOIN ph1 ph ON ph.entity_id = cs.person_id
          LEFT JOIN (SELECT DISTINCT * FROM address WHERE modified_at <= TIMESTAMP '2013-01-01 00:00:00') a ON a.entity_id = cs.customer_id
          LEFT JOIN ct1 ON ct1.territory_id = cs.territory_id),
ct2 AS (SELECT * FROM (SELECT DISTINCT * FROM territory) QUALIFY row_number() OVER (PARTITION BY territory_id ORDER BY modified_at DESC NULLS LAST) = 1),
cs2 AS (SELECT c.*, greatest(c.modified_at, p.modified_at, s.modified_at) AS changed_at, p.first_name, p.last_name,
                 s.name AS store_name_raw
          FROM (SELECT DISTINCT * FROM sales_customer) c
          LEFT JOIN (SELECT DISTINCT * FROM person) p ON p.entity_id = c.person_id
          LEFT JOIN (SELECT DISTINCT * FROM store) s ON s.entity_id = c.store_id),
em2 AS (SELECT DISTINCT entity_id, value AS email FROM (SELECT DISTINCT * FROM person_contact) WHERE contact_type = 'email'),
ph2 AS (SELECT DISTINCT entity_id, value AS phone FROM (SELECT DISTINCT * FROM person_contact) WHERE contact_type = 'phone'),
cv2 AS (SELECT cs.customer_id, cs.changed_at,
                 coalesce(cs.first_name || ' ' || cs.last_name, cs.store_name_raw, 'Desconhecido') AS full_name,
                 CASE WHEN cs.person_id IS NOT NULL THEN 'Individual' ELSE 'Loja' END AS customer_type,
                 coalesce(cs.store_name_raw, '') AS store_name, em.email, ph.phone, ct2.name AS territory,
                 ct2.region_group, ct2.country_code AS country, coalesce(a.state_name, '') AS state, a.city,
                 a.postal_code, cs.modified_at AS row_mod, cs.account_number, a.address_id
          FROM cs2 cs
          LEFT JOIN em2 em ON em.entity_id = cs.person_id
          LEFT JOIN ph2 ph ON ph.entity_id = cs.person_id
          LEFT JOIN (SELECT DISTINCT * FROM address) a ON a.entity_id = cs.customer_id
          LEFT JOIN ct2 ON ct2.territory_id = cs.territory_id),
cu_all AS (
  SELECT *, 1 AS batch, DATE '2013-01-02' AS load_day FROM cv1
  UNION ALL
  SELECT *, 2 AS batch, DATE '2017-01-01' AS load_day FROM cv2 WHERE changed_at > (SELECT max(changed_at) FROM cv1)),
cu_hist AS (
  SELECT *,
         row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC NULLS LAST, full_name DESC NULLS LAST, customer_type DESC NULLS LAST, store_name DESC NULLS LAST, email DESC NULLS LAST, phone DESC NULLS LAST, territory DESC NULLS LAST, region_group DESC NULLS LAST, country DESC NULLS LAST, state DESC NULLS LAST, city DESC NULLS LAST, postal_code DESC NULLS LAST, row_mod DESC NULLS LAST, account_number DESC NULLS LAST, address_id DESC NULLS LAST) = 1 AS is_current,
         row_number() OVER (PARTITION BY customer_id, batch ORDER BY changed_at DESC NULLS LAST, full_name DESC NULLS LAST, customer_type DESC NULLS LAST, store_name DESC NULLS LAST, email DESC NULLS LAST, phone DESC NULLS LAST, territory DESC NULLS LAST, region_group DESC NULLS LAST, country DESC NULLS LAST, state DESC NULLS LAST, city DESC NULLS LAST, postal_code DESC NULLS LAST, row_mod DESC NULLS LAST, account_number DESC NULLS LAST, address_id DESC NULLS LAST) = 1 AS last_in_batch,
         CASE WHEN batch = 1 THEN row_number() OVER (PARTITION BY batch ORDER BY customer_id, changed_at ASC NULLS FIRST, full_name ASC NULLS FIRST, customer_type ASC NULLS FIRST, store_name ASC NULLS FIRST, email ASC NULLS FIRST, phone ASC NULLS FIRST, territory ASC NULLS FIRST, region_group ASC NULLS FIRST, country ASC NULLS FIRST, state ASC NULLS FIRST, city ASC NULLS FIRST, postal_code ASC NULLS FIRST, row_mod ASC NULLS FIRST, account_number ASC NULLS FIRST, address_id ASC NULLS FIRST)
              ELSE (SELECT count(*) FROM cv1) + row_number() OVER (PARTITION BY batch ORDER BY customer_id, changed_at ASC NULLS FIRST, full_name ASC NULLS FIRST, customer_type ASC NULLS FIRST, store_name ASC NULLS FIRST, email ASC NULLS FIRST, phone ASC NULLS FIRST, territory ASC NULLS FIRST, region_group ASC NULLS FIRST, country ASC NULLS FIRST, state ASC NULLS FIRST, city ASC NULLS FIRST, postal_code ASC NULLS FIRST, row_mod ASC NULLS FIRST, account_number ASC NULLS FIRST, address_id ASC NULLS FIRST)
         END AS sk
  FROM cu_all),
cu_dim AS (
  SELECT *, load_day AS valid_from,
         CASE WHEN is_current THEN NULL WHEN last_in_batch THEN DATE '2017-01-01' ELSE load_day END AS valid_to
  FROM cu_hist),
hl1 AS (SELECT * FROM (SELECT DISTINCT * FROM order_line WHERE modified_at <= TIMESTAMP '2013-01-01 00:00:00') QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY modified_at DESC NULLS LAST) = 1),
hh1 AS (SELECT * FROM (SELECT DISTINCT * FROM order_header WHERE modified_at <= TIMESTAMP '2013-01-01 00:00:00') QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY modified_at DESC NULLS LAST) = 1),
hp1 AS (SELECT * FROM (SELECT DISTINCT * FROM product WHERE modified_at <= TIMESTAMP '2013-01-01 00:00:00') QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY modified_at DESC NULLS LAST) = 1),
hl2 AS (SELECT * FROM (SELECT DISTINCT * FROM order_line) QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY modified_at DESC NULLS LAST) = 1),
hh2 AS (SELECT * FROM (SELECT DISTINCT * FROM order_header) QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY modified_at DESC NULLS LAST) = 1),
hp2 AS (SELECT * FROM (SELECT DISTINCT * FROM product) QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY modified_at DESC NULLS LAST) = 1),
hpairs1 AS (SELECT l.line_id, l.order_id, l.product_id, l.quantity, l.unit_price, l.line_total,
                   CAST(h.order_date AS DATE) AS order_date, h.customer_id, h.salesperson_id, p.standard_cost,
                   greatest(l.modified_at, h.modified_at) AS stamp
            FROM hl1 l JOIN hh1 h USING (order_id) JOIN hp1 p USING (product_id)),
hacc1 AS (SELECT * FROM hpairs1 WHERE order_date BETWEEN DATE '2011-01-01' AND DATE '2014-12-31'
          AND customer_id IN (SELECT customer_id FROM sales_customer WHERE modified_at <= TIMESTAMP '2013-01-01 00:00:00')),
hpairs2 AS (SELECT l.line_id, l.order_id, l.product_id, l.quantity, l.unit_price, l.line_total,
                   CAST(h.order_date AS DATE) AS order_date, h.customer_id, h.salesperson_id, p.standard_cost,
                   greatest(l.modified_at, h.modified_at) AS stamp
            FROM hl2 l JOIN hh2 h USING (order_id) JOIN hp2 p USING (product_id)
            WHERE greatest(l.modified_at, h.modified_at) > (SELECT max(stamp) FROM hacc1)),
hacc2 AS (SELECT * FROM hpairs2 WHERE order_date BETWEEN DATE '2011-01-01' AND DATE '2014-12-31'
          AND customer_id IN (SELECT customer_id FROM sales_customer)),
pr_at1 AS (SELECT product_id, sk FROM pr_dim WHERE batch = 1 AND last_in_batch),
pr_at2 AS (SELECT product_id, sk FROM pr_dim WHERE is_current),
cu_at1 AS (SELECT customer_id, sk FROM cu_dim WHERE batch = 1 AND last_in_batch),
cu_at2 AS (SELECT customer_id, sk FROM cu_dim WHERE is_current),
sp_at1 AS (SELECT salesperson_id, sk FROM sp_dim WHERE batch = 1 AND last_in_batch),
sp_at2 AS (SELECT salesperson_id, sk FROM sp_dim WHERE is_current),
hfact AS (
  SELECT a.line_id, a.order_id, a.order_date, coalesce(b.quantity, a.quantity) AS quantity,
         CAST(round(coalesce(b.line_total, a.line_total), 4) AS DECIMAL(19,4)) AS net_revenue,
         CAST(coalesce(b.quantity, a.quantity) * coalesce(b.standard_cost, a.standard_cost) AS DECIMAL(19,4)) AS total_cost,
         p.sk AS product_sk, c.sk AS customer_sk, s.sk AS salesperson_sk, b.line_id IS NOT NULL AS touched2
  FROM hacc1 a LEFT JOIN hacc2 b USING (line_id)
  JOIN pr_at1 p ON p.product_id = a.product_id
  JOIN cu_at1 c ON c.customer_id = a.customer_id
  LEFT JOIN sp_at1 s ON s.salesperson_id = a.salesperson_id
  UNION ALL
  SELECT b.line_id, b.order_id, b.order_date, b.quantity, CAST(round(b.line_total, 4) AS DECIMAL(19,4)),
         CAST(b.quantity * b.standard_cost AS DECIMAL(19,4)), p.sk, c.sk, s.sk, TRUE
  FROM hacc2 b
  JOIN pr_at2 p ON p.product_id = b.product_id
  JOIN cu_at2 c ON c.customer_id = b.customer_id
  LEFT JOIN sp_at2 s ON s.salesperson_id = b.salesperson_id
  WHERE b.line_id NOT IN (SELECT line_id FROM hacc1)),
hf AS (SELECT *, CAST(net_revenue - total_cost AS DECIMAL(19,4)) AS gross_profit FROM hfact),
g AS (SELECT pr_dim.category, pr_dim.subcategory, CAST(sum(net_revenue) AS DECIMAL(29,4)) AS revenue,
             CAST(sum(total_cost) AS DECIMAL(29,4)) AS cost, CAST(sum(gross_profit) AS DECIMAL(29,4)) AS profit
      FROM hf JOIN pr_dim ON pr_dim.sk = hf.product_sk  GROUP BY 1, 2)
SELECT category, subcategory, revenue, cost, profit, CAST(CASE WHEN (CAST((revenue) * 10000 AS HUGEINT)) IS NULL OR (CAST((revenue) * 10000 AS HUGEINT)) = 0 OR (CAST((profit) * 10000 AS HUGEINT) * 100) IS NULL THEN NULL ELSE CAST(sign(CAST((profit) * 10000 AS HUGEINT) * 100) * sign(CAST((revenue) * 10000 AS HUGEINT)) * ((2 * abs(CAST((profit) * 10000 AS HUGEINT) * 100) * 100 + abs(CAST((revenue) * 10000 AS HUGEINT))) // (2 * abs(CAST((revenue) * 10000 AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(20,2)) AS margin_pct FROM g
ORDER BY margin_pct DESC NULLS LAST
