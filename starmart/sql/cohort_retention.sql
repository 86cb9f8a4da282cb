-- Customers, orders and revenue per month of first order and months since.
-- Reference SQL (DuckDB) over the source tables, each registered as a view under its name.
WITH fact AS (SELECT *, date_trunc('month', order_date)::DATE AS order_month FROM {standard_fact}),
firsts AS (SELECT customer_id, min(order_month) AS cohort_month FROM fact GROUP BY ALL),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM firsts GROUP BY ALL),
cells AS (SELECT cohort_month, CAST(date_diff('month', cohort_month, order_month) AS INT) AS months_since,
                 count(DISTINCT customer_id) AS customers, count(DISTINCT order_id) AS orders,
                 CAST(sum(net_revenue) AS DECIMAL(29,4)) AS revenue
          FROM fact JOIN firsts USING (customer_id) GROUP BY ALL)
SELECT cohort_month, months_since, cohort_size, customers, orders, revenue,
       CAST(((20000 * customers + cohort_size) // (2 * cohort_size)) * 0.01 AS DECIMAL(20,2)) AS retention_pct
FROM cells JOIN sizes USING (cohort_month)
