"""orderlens: order-fulfillment analytics on Spark.

Raw marketplace tables (orders, items, payments, customers, sellers,
products) become typed staging views, then fact, dimension and daily tables,
and from those the dashboard metrics: order volumes, fulfillment time,
on-time delivery, seller hand-off, backlog risk and regional delays. Table
profiling, data-quality checks, incremental loads and a streaming variant
of the daily table sit beside them. Every operator is a function from
DataFrames to a DataFrame.
"""
