-- Territory rows changed after 2013-01-01.
-- Reference SQL (DuckDB) over the source tables, each registered as a view under its name.
SELECT territory_id, modified_at, name AS territory, country_code AS country, region_group
FROM (SELECT DISTINCT * FROM territory) WHERE modified_at > TIMESTAMP '2013-01-01 00:00:00'
