"""Driver-side file-system calls through Hadoop's FileSystem API.

Works for any URI Spark can write to (local, HDFS, object stores), so tables,
checkpoints and stored schemas can live in a shared folder on a cluster.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _path(spark, path)
    return bool(fs.exists(p))


def delete(spark: SparkSession, path: str) -> None:
    """Recursively delete ``path`` (callers only pass folders they created)."""
    p, fs = _path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def made(path: str) -> str:
    """Notes that this run is about to make the folder ``path``, which must be a new one; returns it."""
    _MADE.add(path.rstrip("/"))
    return path


def delete_made(spark: SparkSession, path: str) -> bool:
    """Delete ``path`` if this run made it; what an earlier run left is the operator's to remove."""
    if path.rstrip("/") not in _MADE:
        return False
    delete(spark, path)
    _MADE.discard(path.rstrip("/"))
    return True


_MADE: set[str] = set()


def switch_text(spark: SparkSession, path: str, text: str) -> None:
    """Replace a small text file at once: a reader finds the old text or the new one, also after a crash."""
    jvm, aside = spark.sparkContext._jvm, f"{path}.{uuid.uuid4().hex[:8]}"
    write_text(spark, aside, text)
    option = jvm.org.apache.hadoop.fs.Options.Rename
    overwrite = spark.sparkContext._gateway.new_array(option, 1)
    overwrite[0] = option.OVERWRITE
    old, new = jvm.org.apache.hadoop.fs.Path(aside), jvm.org.apache.hadoop.fs.Path(path)
    jvm.org.apache.hadoop.fs.FileContext.getFileContext(new.toUri(), spark.sparkContext._jsc.hadoopConfiguration()).rename(old, new, overwrite)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    p, fs = _path(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    p, fs = _path(spark, path)
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the visible files directly under ``path``."""
    p, fs = _path(spark, path)
    if not fs.exists(p):
        return []
    names = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isFile() and not name.startswith((".", "_")):
            names.append(name)
    return sorted(names)


def has_files(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` (a folder, a file or a glob) holds a visible file."""
    p, fs = _path(spark, path)
    for st in fs.globStatus(p) or []:
        children = [st] if st.isFile() else fs.listStatus(st.getPath())
        for child in children:
            if child.isFile() and not child.getPath().getName().startswith((".", "_")):
                return True
    return False


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Full paths matching a Hadoop glob pattern."""
    p, fs = _path(spark, pattern)
    return sorted(st.getPath().toString() for st in (fs.globStatus(p) or []))


def size(spark: SparkSession, pattern: str) -> int:
    """Bytes in the files and folders that match a Hadoop glob pattern."""
    p, fs = _path(spark, pattern)
    return sum(fs.getContentSummary(st.getPath()).getLength() for st in (fs.globStatus(p) or []))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders directly under ``path`` (hidden ones skipped)."""
    p, fs = _path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(
        st.getPath().getName()
        for st in fs.listStatus(p)
        if st.isDirectory() and not st.getPath().getName().startswith((".", "_"))
    )


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a local master with no setting, a fresh local folder is created and
    registered as the checkpoint directory; on a cluster the setting is
    required, because a machine-local folder is not visible to executors.
    """
    sc = spark.sparkContext
    d = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if d:
        return d.rstrip("/")
    if sc.master.startswith("local"):
        import tempfile

        d = tempfile.mkdtemp(prefix="strata-")
        sc.setCheckpointDir(d)
        return d
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared work root."""
    return f"{work_root(spark)}/strata/{name}-{uuid.uuid4().hex[:12]}"


def kept_run_folder(spark: SparkSession, name: str) -> str:
    """The same folder for the same ``name`` throughout a run, so that a table stored there is replaced."""
    key = (spark.sparkContext.applicationId, name)
    if key not in _KEPT:
        _KEPT[key] = new_run_folder(spark, name)
    return _KEPT[key]


_KEPT: dict[tuple[str, str], str] = {}


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings that hold while the ``with`` block runs."""
    before = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


#: A query's shuffle files go when it ends, and not only once the driver collects garbage.
FREE_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
#: How stored tables are compressed: in some two thirds of the space that Spark's default takes.
COMPRESSED = {"compression": "zstd"}


def store(rows: DataFrame, path: str, mode: str = "error") -> None:
    """Write a Parquet table, leaving nothing on disk but the table."""
    with settings(rows.sparkSession, FREE_SHUFFLES):
        rows.write.mode(mode).options(**COMPRESSED).parquet(path)


def materialize(df, label: str):
    """Write ``df`` once to a fresh Parquet folder in the work root; read it back.

    Cuts the lineage (a lost executor recomputes from the written files, and
    every later branch sees the same rows) in one job.  Returns the new
    DataFrame and the folder, which the caller may delete once done with it.
    """
    spark = df.sparkSession
    path = new_run_folder(spark, label)
    store(df, path)
    return spark.read.parquet(path), path
