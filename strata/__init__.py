"""strata: incremental bookstore analytics on Apache Spark.

Bronze, silver and gold tables built from landing files, data-quality rules,
lookup enrichment, change-data-capture into current-state (SCD type 1) and
history (SCD type 2) tables, and the batch and streaming jobs that keep them
up to date.  Everything is expressed with Spark's DataFrame, SQL and
Structured Streaming APIs.
"""

__version__ = "0.1.0"
