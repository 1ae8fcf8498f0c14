"""shoplens: retail analytics on Spark.

Cleans and validates a fashion web shop's raw order data, builds denormalised
marts, profiles the tables, analyses customers, products, promotions and
operations, derives daily forecasting features and forecasts revenue.

Every operator is a lazy ``DataFrame -> DataFrame`` function; the jobs in
``shoplens.plans`` and ``shoplens.streaming`` load tables from a folder of
Parquet files, run the operators and write results.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
