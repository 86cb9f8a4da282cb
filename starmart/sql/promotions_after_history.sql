-- Promotion dimension after the two-step history load.
-- Reference SQL (DuckDB) over the source tables, each registered as a view under its name.
WITH
o1 AS (SELECT * FROM (SELECT DISTINCT * FROM special_offer WHERE modified_at <= TIMESTAMP '2013-01-01 00:00:00') QUALIFY row_number() OVER (PARTITION BY offer_id ORDER BY modified_at DESC NULLS LAST) = 1),
o2 AS (SELECT * FROM (SELECT * FROM (SELECT DISTINCT * FROM special_offer) QUALIFY row_number() OVER (PARTITION BY offer_id ORDER BY modified_at DESC NULLS LAST) = 1) WHERE modified_at > (SELECT max(modified_at) FROM o1)),
merged AS (
  SELECT o1.offer_id, coalesce2.description, o1.offer_type, o1.category, coalesce2.discount_pct, o1.min_qty, o1.max_qty,
         o1.start_date, o1.end_date, row_number() OVER (ORDER BY o1.offer_id) AS sk
  FROM o1 LEFT JOIN o2 USING (offer_id)
  CROSS JOIN LATERAL (SELECT CASE WHEN o2.offer_id IS NULL THEN o1.description ELSE o2.description END AS description,
                             CASE WHEN o2.offer_id IS NULL THEN o1.discount_pct ELSE o2.discount_pct END AS discount_pct) coalesce2
  UNION ALL
  SELECT offer_id, description, offer_type, category, discount_pct, min_qty, max_qty, start_date, end_date,
         (SELECT count(*) FROM o1) + row_number() OVER (ORDER BY offer_id)
  FROM o2 WHERE offer_id NOT IN (SELECT offer_id FROM o1))
SELECT offer_id AS promotion_id, description, offer_type AS discount_type, category, discount_pct AS discount_rate,
       min_qty, max_qty, start_date AS starts_at, end_date AS ends_at, CAST(sk AS BIGINT) AS promotion_sk FROM merged
