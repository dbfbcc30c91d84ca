"""barograph: weather observation analytics on Spark.

Ingests landed weather-service responses, validates and deduplicates them,
keeps location and reading tables, copies flat rows to an analytical table,
reports daily and weekly trends, spread and sudden changes, and finds
similar readings by sentence embeddings, with DataFrames, Spark SQL, MLlib
and Structured Streaming.
"""

__version__ = "0.1.0"
