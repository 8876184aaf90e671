"""The bookstore jobs: order, catalogue, user and side-input pipelines.

Each job takes a SparkSession and the folder holding its input tables (one
Parquet dataset per table name) and returns a DataFrame.  Jobs that keep
stored tables write them under a fresh folder in the shared work root
(``spark.checkpoint.dir``).
"""
