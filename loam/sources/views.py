"""Published results ("views") on shared storage.

Two forms, both plain Parquet written by Spark:

* **Versioned views** (``publish_view`` / ``read_view``) for batch results
  such as the nightly daily report.  Each publication writes a new
  ``version=N`` folder and only then appends ``N`` to a small manifest, so
  a reader resolves the newest committed version and sees either the old or
  the new result, never a mix.

* **Upsert logs** (``upsert_batch`` / ``read_latest``) for streaming
  results in update mode.  Each micro-batch writes its changed rows to its
  own ``batch_id=N`` folder (overwritten on retry, so a replayed batch does
  not duplicate), and readers take the newest row per key.  Keys that did
  not change in a batch keep their earlier row.  Older micro-batches are
  folded into one row per key from time to time, so that a job that runs for
  months stays as quick to read as a new one.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _manifest(path: str) -> str:
    return f"{path.rstrip('/')}/_manifest"


def _data(path: str) -> str:
    return f"{path.rstrip('/')}/data"


def current_version(spark: SparkSession, path: str) -> int | None:
    """Newest committed version of a view, or None before the first publication."""
    try:
        row = spark.read.parquet(_manifest(path)).agg(F.max("version")).first()
    except AnalysisException:
        return None
    return None if row is None else row[0]


def publish_view(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> int:
    """Write ``df`` as the next version of the view at ``path`` and commit it."""
    spark = df.sparkSession
    prev = current_version(spark, path)
    version = 0 if prev is None else prev + 1
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{_data(path)}/version={version}")
    spark.createDataFrame([(version,)], "version bigint").write.mode("append").parquet(_manifest(path))
    return version


def read_view(spark: SparkSession, path: str) -> DataFrame:
    """The newest committed version of a view."""
    version = current_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no published view at {path}")
    return spark.read.option("mergeSchema", "true").parquet(f"{_data(path)}/version={version}")


# Micro-batches after which the rows so far are folded into one per key.
FOLD_EVERY = 20


def numbered_folders(spark: SparkSession, path: str, name: str) -> list[int]:
    """The numbers N of the finished folders ``name=N`` right under ``path``, ascending."""
    files = spark._jvm.org.apache.hadoop.fs
    root = files.Path(path)
    store = root.getFileSystem(spark._jsc.hadoopConfiguration())
    if not store.exists(root):
        return []
    found = (x.getPath() for x in store.listStatus(root))
    return sorted(int(x.getName().partition("=")[2]) for x in found if x.getName().startswith(f"{name}=") and store.exists(files.Path(x, "_SUCCESS")))


def upsert_batch(df: DataFrame, batch_id: int, path: str, keys: Sequence[str] = (), schema: str | None = None, fold_every: int = FOLD_EVERY) -> None:
    """Write one micro-batch of changed rows; a retried batch overwrites its own folder.

    With ``keys`` (and ``schema``), every ``fold_every``-th micro-batch first
    stores the newest row per key of all earlier ones, so that readers open at
    most that one folder and those written since.
    """
    path = path.rstrip("/")
    if keys and batch_id and batch_id % fold_every == 0:
        _latest(df.sparkSession, path, keys, schema, batch_id).write.mode("overwrite").parquet(f"{path}/_folds/before={batch_id}")
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def read_latest(spark: SparkSession, path: str, keys: Sequence[str], schema: str | None = None, before: int | None = None) -> DataFrame:
    """The newest row per key across all upserted micro-batches, or those earlier than ``before``."""
    return _latest(spark, path.rstrip("/"), keys, schema, before).drop("batch_id")


def _latest(spark: SparkSession, path: str, keys: Sequence[str], schema: str | None, before: int | None) -> DataFrame:
    reader = lambda: spark.read.schema(f"{schema}, batch_id bigint") if schema else spark.read
    reached = lambda number: before is None or number <= before
    folded = max(filter(reached, numbered_folders(spark, f"{path}/_folds", "before")), default=0)
    since = [n for n in numbered_folders(spark, path, "batch_id") if n >= folded and (before is None or n < before)]
    parts = [reader().option("basePath", path).parquet(*(f"{path}/batch_id={n}" for n in since))] if since else []
    parts += [reader().parquet(f"{path}/_folds/before={folded}")] if folded else []
    rows = reduce(DataFrame.unionByName, parts or [spark.createDataFrame([], f"{schema}, batch_id bigint")])
    rest = [c for c in rows.columns if c not in keys and c != "batch_id"]
    latest = rows.groupBy(*keys).agg(F.max(F.struct("batch_id", *rest)).alias("_l"))
    return latest.select(*keys, *[F.col("_l")[c].alias(c) for c in rest], "_l.batch_id").select(*rows.columns)
