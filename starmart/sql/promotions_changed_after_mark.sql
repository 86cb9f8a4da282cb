-- Special offer rows changed after 2013-01-01.
-- Reference SQL (DuckDB) over the source tables, each registered as a view under its name.
SELECT offer_id AS promotion_id, modified_at, description, discount_pct AS discount_rate, offer_type AS discount_type,
       category, min_qty, max_qty, start_date AS starts_at, end_date AS ends_at
FROM (SELECT DISTINCT * FROM special_offer) WHERE modified_at > TIMESTAMP '2013-01-01 00:00:00'
