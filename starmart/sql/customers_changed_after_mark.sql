-- Customer rows changed after 2013-01-01 by themselves, their person or their store.
-- Reference SQL (DuckDB) over the source tables, each registered as a view under its name.
SELECT c.customer_id, c.modified_at, greatest(c.modified_at, p.modified_at, s.modified_at) AS changed_at
FROM (SELECT DISTINCT * FROM sales_customer) c
LEFT JOIN person p ON p.entity_id = c.person_id
LEFT JOIN store s ON s.entity_id = c.store_id
WHERE greatest(c.modified_at, p.modified_at, s.modified_at) > TIMESTAMP '2013-01-01 00:00:00'
