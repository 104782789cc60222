"""pricecast: daily price series analytics and forecasting on Spark.

Every operator is a plain function from DataFrames to a DataFrame keyed by
``series_id``, so that thousands of instruments are processed in one plan.
``pricecast.plans`` wires the operators to stored tables; ``pricecast.streaming``
holds the continuous ingest job.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
