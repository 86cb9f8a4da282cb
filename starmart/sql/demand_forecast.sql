-- Units per product and month of 2015 from twelve month levels and one slope, fitted to 2011 to 2014 by least squares.
-- The slope is the sum of (distance from the calendar month's mean date) * units over the sum of squared distances, 8640.
-- Reference SQL (DuckDB) over the source tables, each registered as a view under its name.
WITH sold AS (SELECT product_id, year(order_date) AS y, month(order_date) AS m, sum(quantity) AS units
              FROM {standard_fact} GROUP BY ALL),
series AS (SELECT p.product_id, y.y, m.m, coalesce(units, 0) AS units
           FROM (SELECT DISTINCT product_id FROM sold) p CROSS JOIN range(2011, 2015) y(y) CROSS JOIN range(1, 13) m(m)
           LEFT JOIN sold s ON s.product_id = p.product_id AND s.y = y.y AND s.m = m.m),
slopes AS (SELECT product_id, sum((12 * (y - 2011) - 18) * units) AS slope_8640 FROM series GROUP BY ALL),
months AS (SELECT product_id, m, sum(units) AS units_4, CAST(sum(units) FILTER (y = 2014) AS BIGINT) AS units_last_year
           FROM series GROUP BY ALL),
-- The month's mean lies 30 months before the forecast month: units_4 / 4 + 30 * slope_8640 / 8640, in 288ths.
fits AS (SELECT *, CAST(greatest(72 * units_4 + slope_8640, 0) AS HUGEINT) AS value_288 FROM months JOIN slopes USING (product_id))
SELECT product_id, make_date(2015, m, 1) AS month,
       CAST(((value_288 * 20000 + 288) // 576) * 0.0001 AS DECIMAL(20,4)) AS forecast, units_last_year
FROM fits
