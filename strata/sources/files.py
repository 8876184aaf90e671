"""Batch and incremental readers for landing folders.

``read_files`` reads a whole folder in one batch.  ``stream_files`` reads only
files not seen before; its schema is inferred once, stored beside the
checkpoint as JSON, and reused on every restart until a full refresh removes
it, so a later file can neither change types nor force a re-inference.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata import fs


def read_files(spark: SparkSession, path: str, fmt: str, schema: T.StructType | str | None = None, **options) -> DataFrame:
    """Batch read of every file in ``path`` (formats: parquet, json, csv, ...)."""
    reader = spark.read.format(fmt).options(**{k: str(v) for k, v in options.items()})
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def read_csv(spark: SparkSession, path: str, **options) -> DataFrame:
    """CSV with a header row and inferred types; text kept exactly.

    Leading and trailing spaces (full-width ones too) are kept, and an empty
    field is null.
    """
    opts = {
        "header": "true",
        "inferSchema": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "dateFormat": "yyyy-MM-dd",
        "encoding": "UTF-8",
    }
    opts.update({k: str(v) for k, v in options.items()})
    return spark.read.options(**opts).csv(path)


def all_text(schema: T.StructType) -> T.StructType:
    """The same top-level fields, every one typed as text.

    The JSON reader keeps an array or object under a text field as its JSON
    text, so nothing is lost.
    """
    return T.StructType([T.StructField(f.name, T.StringType(), True) for f in schema.fields])


def infer_schema(spark: SparkSession, path: str, fmt: str, **options) -> T.StructType:
    """Infer the schema of the files now in ``path``; an empty folder is an error."""
    if not fs.has_files(spark, path):
        raise FileNotFoundError(f"no files to infer a schema from in {path}")
    return read_files(spark, path, fmt, **options).schema


def stored_schema(
    spark: SparkSession,
    path: str,
    fmt: str,
    schema_path: str,
    infer_types: bool = True,
    needed: str | None = None,
    **options,
) -> T.StructType:
    """The stored schema for ``path``, inferring and storing it on first use.

    ``needed`` lists fields and types that a job relies on, so that they do not
    hang on what the first files happen to hold; only further fields are inferred.
    """
    target = f"{schema_path}/schema.json"
    if fs.exists(spark, target):
        return T.StructType.fromJson(json.loads(fs.read_text(spark, target)))
    schema = infer_schema(spark, path, fmt, **options)
    if needed:
        fixed = T.StructType.fromDDL(needed)
        schema = T.StructType(fixed.fields + [f for f in schema.fields if f.name not in fixed.names])
    if not infer_types:
        schema = all_text(schema)
    fs.write_text(spark, target, schema.json())
    return schema


def stream_files(
    spark: SparkSession,
    path: str,
    fmt: str,
    schema_path: str,
    infer_types: bool = True,
    max_files_per_trigger: int | None = None,
    needed: str | None = None,
    **options,
) -> DataFrame:
    """Streaming read of new files in ``path`` with a stored schema.

    ``infer_types=False`` keeps every top-level value as text.  ``needed`` fields
    are there, with their types, whatever the first files hold.
    """
    schema = stored_schema(spark, path, fmt, schema_path, infer_types, needed, **options)
    reader = spark.readStream.format(fmt).schema(schema).options(**{k: str(v) for k, v in options.items()})
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)


def misfits(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Lines of the JSON files in ``path`` with a value that does not fit ``schema``, or that are no JSON.

    A load with this schema leaves such values null.  Columns: file_name, line.
    """
    whole = T.StructType([*schema.fields, T.StructField("_misfit", T.StringType())])
    parsed = F.from_json("line", whole, {"columnNameOfCorruptRecord": "_misfit"})
    lines = spark.read.text(path).select("_metadata.file_name", F.col("value").alias("line"))
    return lines.where(parsed["_misfit"].isNotNull())


def schema_table(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """A schema as rows: position (1-based), column_name, data_type."""
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(schema.fields)]
    return spark.createDataFrame(rows, "position int, column_name string, data_type string")


def file_listing(spark: SparkSession, path: str) -> DataFrame:
    """Files in a landing folder: file_name, bytes and modified, from their metadata alone; empty files are left out."""
    files = spark.read.format("binaryFile").load(path)  # the content is read only if asked for
    return files.select(F.element_at(F.split("path", "/"), -1).alias("file_name"), F.col("length").alias("bytes"), F.col("modificationTime").alias("modified"))


def file_inventory(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Files in a landing folder with the rows each holds.

    Columns: file_name, rows.  Counts come from a distributed scan grouped by
    Spark's hidden ``_metadata.file_name`` column.
    """
    df = spark.read.format(fmt).load(path)
    return df.groupBy(F.col("_metadata.file_name").alias("file_name")).agg(F.count(F.lit(1)).alias("rows"))
