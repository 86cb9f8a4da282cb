-- The five line measures of every current line.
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
m AS (SELECT ll.line_id, CAST(ll.quantity * ll.unit_price AS DECIMAL(19,4)) AS gross,
             CAST(round(ll.line_total, 4) AS DECIMAL(19,4)) AS net,
             CAST(ll.quantity * pl.standard_cost AS DECIMAL(19,4)) AS cost
      FROM ll JOIN pl USING (product_id))
SELECT line_id, gross AS gross_revenue, net AS net_revenue, cost AS total_cost,
       CAST(net - cost AS DECIMAL(19,4)) AS gross_profit, CASE WHEN net > 0 THEN CAST(CASE WHEN (CAST((net) * 10000 AS HUGEINT)) IS NULL OR (CAST((net) * 10000 AS HUGEINT)) = 0 OR (CAST((net - cost) * 10000 AS HUGEINT)) IS NULL THEN NULL ELSE CAST(sign(CAST((net - cost) * 10000 AS HUGEINT)) * sign(CAST((net) * 10000 AS HUGEINT)) * ((2 * abs(CAST((net - cost) * 10000 AS HUGEINT)) * 10000 + abs(CAST((net) * 10000 AS HUGEINT))) // (2 * abs(CAST((net) * 10000 AS HUGEINT)))) AS DECIMAL(38,0)) * 0.0001 END AS DECIMAL(10,4)) ELSE CAST(0 AS DECIMAL(10,4)) END AS margin FROM m
