"""Stored tables are compressed and leave no shuffle files behind."""

from __future__ import annotations

import time

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from strata import fs
from strata.streaming import run_append


def _compression(folder: str) -> set[str]:
    files = [f for f in pq.ParquetDataset(folder).files if f.endswith(".parquet")]
    return {pq.ParquetFile(f).metadata.row_group(0).column(0).compression for f in files}


def _shuffle_bytes(spark) -> int:
    """Bytes of shuffle files that the local executor keeps."""
    blocks = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return sum(blocks.apply(i).length() for i in range(blocks.size()) if blocks.apply(i).getName().startswith("shuffle_"))


def test_store_leaves_only_a_compressed_table(spark, scratch):
    before = _shuffle_bytes(spark)
    fs.store(spark.range(200_000).select(F.uuid().alias("key")).repartition(4, "key"), f"{scratch}/table")
    assert _compression(f"{scratch}/table") == {"ZSTD"}
    deadline = time.time() + 20
    while _shuffle_bytes(spark) > before and time.time() < deadline:  # removed in the background
        time.sleep(0.2)
    assert _shuffle_bytes(spark) <= before
    assert spark.read.parquet(f"{scratch}/table").count() == 200_000


def test_settings_are_put_back(spark):
    key = next(iter(fs.FREE_SHUFFLES))
    before = spark.conf.get(key)
    with fs.settings(spark, fs.FREE_SHUFFLES):
        assert spark.conf.get(key) == "true"
    assert spark.conf.get(key) == before


def test_appended_streams_are_compressed(spark, scratch):
    spark.range(10).write.parquet(f"{scratch}/in")
    run_append(spark.readStream.schema("id long").parquet(f"{scratch}/in"), f"{scratch}/out", f"{scratch}/checkpoint")
    assert _compression(f"{scratch}/out") == {"ZSTD"}
