-- Order lines changed strictly after 2013-06-30.
-- Reference SQL (DuckDB) over the source tables, each registered as a view under its name.
SELECT * FROM order_line WHERE modified_at > TIMESTAMP '2013-06-30 00:00:00'
