"""From raw documents to packed training sequences, in four stages.

Each stage takes the documents that the one before it kept, as Parquet, and
calls one operator of ``strata.llm`` on all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.fs import new_run_folder
from strata.llm import languages, packing, secrets_ledger, simhash
from strata.plans.inputs import table


def with_language(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drops documents in no language: null texts and texts without letters.

    Languages are learned from the documents' own labels; without any label, no
    language is known, but texts with letters stay.
    """
    found = languages.predict(docs, languages.learn(docs), keep=docs.columns)
    return found.where("has_letters").select(docs.columns)


def without_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of every group of near copies.

    A row that repeats another's id and text goes too.  Null and empty texts are
    near copies of each other.
    """
    copies = simhash.near_duplicates(docs).where("doc_id <> component_id").select("doc_id")
    kept = docs.join(copies, "doc_id", "left_anti").select(docs.columns)
    repeated = docs.groupBy("doc_id").count().where("count > 1").select("doc_id")
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.join(repeated, "doc_id", "left_anti").unionByName(once).select(docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Puts a marker in place of every secret; no row goes, and null and empty texts stay as they are."""
    versions = docs.select(F.col("doc_id").alias("path"), "text")
    found = secrets_ledger.scan(versions, new_run_folder(spark, "secrets-ledger")).where(F.size("findings") > 0)
    found = found.select(F.col("path").alias("doc_id"), F.lit(True).alias("_found")).distinct()
    clean = secrets_ledger.redact(docs.join(found, "doc_id", "left"), where=F.col("_found"))
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return clean.withColumn("n_chars", F.when(F.col("_found"), length).otherwise(F.col("n_chars"))).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The place of every piece of every row in the training sequences; a null or empty text is one piece."""
    return packing.packed_pieces(docs)


STAGES = [
    ("language", with_language),
    ("near duplicates", without_copies),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Applies all stages to the documents in ``source_dir``."""
    docs = table(spark, source_dir, "documents")
    for name, stage in STAGES:
        folder = new_run_folder(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, source_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
