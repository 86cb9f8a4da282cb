"""starmart: an incremental sales data warehouse and KPI library on Spark.

The library loads operational sales tables (orders, order lines, products,
customers, salespeople, territories, special offers) into a star schema with
a generated calendar, type 1 and type 2 slowly changing dimensions, surrogate
keys and an upserted, month-partitioned sales fact, and answers ten KPI
reports over it. Every step is a DataFrame plan, so it runs unchanged from a
laptop to a large cluster.
"""

__version__ = "0.1.0"
