"""tidylake: a small data lake on Spark.

Ingests a flat crossing-count file and a feed of nested scholarly-work records,
cleans both into Parquet, registers them as external tables, answers trend,
ranking and aggregate reports, exports results as CSV and keeps an audit table of
its runs. Everything runs as Spark DataFrame, SQL and Structured Streaming jobs.
"""

__version__ = "0.1.0"
