"""orderlens: Spark-native analytics for restaurant loyalty, pizza delivery and
subscription data.

Every report is a function from DataFrames to a DataFrame built on Spark's own
functions, so Catalyst pushes filters into the Parquet scans, prunes columns and
plans partial aggregation before each shuffle. ``orderlens.jobs`` binds the
reports to a folder of Parquet tables.
"""

__version__ = "0.1.0"
