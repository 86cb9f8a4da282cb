-- Header freight and tax against their allocation to fact lines.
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
lines AS (SELECT ll.line_id, ll.order_id, CAST(hl.order_date AS DATE) AS order_date, hl.customer_id,
                 hl.salesperson_id, hl.territory_id, ll.product_id, ll.offer_id, ll.quantity, ll.unit_price,
                 ll.unit_price_discount AS discount, pl.standard_cost, ll.line_total, hl.subtotal,
                 hl.freight, hl.tax,
                 CAST(ll.quantity * ll.unit_price AS DECIMAL(19,4)) AS gross,
                 CAST(round(ll.line_total, 4) AS DECIMAL(19,4)) AS net,
                 CAST(ll.quantity * pl.standard_cost AS DECIMAL(19,4)) AS cost
          FROM ll JOIN hl USING (order_id) JOIN pl USING (product_id)),
screened AS (SELECT *, CASE WHEN order_date NOT BETWEEN DATE '2011-01-01' AND DATE '2014-12-31' THEN 'date'
                          WHEN customer_id NOT IN (SELECT customer_id FROM sales_customer) THEN 'customer'
                          END AS reason FROM lines),
fact AS (SELECT line_id, order_id, order_date, product_id, customer_id,
                CASE WHEN salesperson_id IN (SELECT salesperson_id FROM spc) THEN salesperson_id END AS salesperson_id,
                CASE WHEN territory_id IN (SELECT territory_id FROM tl) THEN territory_id END AS territory_id,
                CASE WHEN offer_id IN (SELECT offer_id FROM ol) THEN offer_id END AS offer_id,
                quantity, unit_price, discount, standard_cost, gross AS gross_revenue, net AS net_revenue,
                cost AS total_cost, CAST(net - cost AS DECIMAL(19,4)) AS gross_profit, CASE WHEN net > 0 THEN CAST(CASE WHEN (CAST((net) * 10000 AS HUGEINT)) IS NULL OR (CAST((net) * 10000 AS HUGEINT)) = 0 OR (CAST((net - cost) * 10000 AS HUGEINT)) IS NULL THEN NULL ELSE CAST(sign(CAST((net - cost) * 10000 AS HUGEINT)) * sign(CAST((net) * 10000 AS HUGEINT)) * ((2 * abs(CAST((net - cost) * 10000 AS HUGEINT)) * 10000 + abs(CAST((net) * 10000 AS HUGEINT))) // (2 * abs(CAST((net) * 10000 AS HUGEINT)))) AS DECIMAL(38,0)) * 0.0001 END AS DECIMAL(10,4)) ELSE CAST(0 AS DECIMAL(10,4)) END AS margin,
                CASE WHEN subtotal = 0 THEN NULL ELSE CAST(CAST(sign(((CASE WHEN subtotal = 0 THEN NULL ELSE sign(CAST((freight) * 10000 AS HUGEINT)) * ((2 * abs(CAST((freight) * 10000 AS HUGEINT)) * 1000000000000 + CAST((subtotal) * 10000 AS HUGEINT)) // (2 * CAST((subtotal) * 10000 AS HUGEINT))) END) * CAST(line_total * 1000000 AS HUGEINT))) * ((2 * abs(((CASE WHEN subtotal = 0 THEN NULL ELSE sign(CAST((freight) * 10000 AS HUGEINT)) * ((2 * abs(CAST((freight) * 10000 AS HUGEINT)) * 1000000000000 + CAST((subtotal) * 10000 AS HUGEINT)) // (2 * CAST((subtotal) * 10000 AS HUGEINT))) END) * CAST(line_total * 1000000 AS HUGEINT))) + 100000000000000) // 200000000000000) AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(19,4)) END AS freight, CASE WHEN subtotal = 0 THEN NULL ELSE CAST(CAST(sign(((CASE WHEN subtotal = 0 THEN NULL ELSE sign(CAST((tax) * 10000 AS HUGEINT)) * ((2 * abs(CAST((tax) * 10000 AS HUGEINT)) * 1000000000000 + CAST((subtotal) * 10000 AS HUGEINT)) // (2 * CAST((subtotal) * 10000 AS HUGEINT))) END) * CAST(line_total * 1000000 AS HUGEINT))) * ((2 * abs(((CASE WHEN subtotal = 0 THEN NULL ELSE sign(CAST((tax) * 10000 AS HUGEINT)) * ((2 * abs(CAST((tax) * 10000 AS HUGEINT)) * 1000000000000 + CAST((subtotal) * 10000 AS HUGEINT)) // (2 * CAST((subtotal) * 10000 AS HUGEINT))) END) * CAST(line_total * 1000000 AS HUGEINT))) + 100000000000000) // 200000000000000) AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(19,4)) END AS tax
         FROM screened WHERE reason IS NULL),
a AS (SELECT order_id, CAST(sum(freight) AS DECIMAL(29,4)) AS allocated_freight, CAST(sum(tax) AS DECIMAL(29,4)) AS allocated_tax
      FROM fact GROUP BY order_id)
SELECT order_id, hl.freight AS header_freight, allocated_freight, CAST(hl.freight - allocated_freight AS DECIMAL(30,4)) AS freight_gap,
       hl.tax AS header_tax, allocated_tax, CAST(hl.tax - allocated_tax AS DECIMAL(30,4)) AS tax_gap
FROM hl JOIN a USING (order_id) WHERE hl.subtotal <> 0
