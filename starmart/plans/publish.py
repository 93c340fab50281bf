"""Publish table sets atomically: write a new version, then record it as current.

A published root holds ``versions/<version>/<table>`` folders and a ``_published``
log with one small file per successful publish. Readers take the newest logged
version. A job that fails part way has written only an unlogged version folder, so
readers keep seeing the previous contents; rerunning the job writes a fresh version.
Old versions stay readable until an operator removes them.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Collection

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_OPEN_FILES_CONF = "spark.sql.maxConcurrentOutputFileWriters"
_OPEN_FILES = 20
_LOG = "version string, tables array<string>, held map<string,array<string>>"


def new_version_id() -> str:
    """A fresh, time-ordered version id."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def version_path(root: str, version: str, table: str) -> str:
    return f"{root.rstrip('/')}/versions/{version}/{table}"


def write_partitioned(df: DataFrame, path: str, columns: list[str], mode: str = "errorifexists") -> None:
    """Write ``df`` as Parquet with a folder for each value of ``columns``.

    By default each task sorts its rows by these first, and wide rows spill to disk. With a file open for
    each value they are written as they come; only a task with more values than that sorts the rest.
    """
    conf = df.sparkSession.conf
    before = conf.get(_OPEN_FILES_CONF)
    conf.set(_OPEN_FILES_CONF, str(_OPEN_FILES))
    try:
        df.write.mode(mode).option("partitionOverwriteMode", "dynamic").partitionBy(*columns).parquet(path)
    finally:
        conf.set(_OPEN_FILES_CONF, before)


def publish(tables: dict[str, DataFrame], root: str, partition_by: dict[str, list[str]] | None = None,
            onto: str | None = None, extend: Collection[str] = ()) -> str:
    """Write every table of ``tables`` as one new version under ``root``; then log it.

    ``onto`` names a version whose other tables the new one keeps without writing them again. Of
    tables in ``extend``, only rows to add are given: the new version has these and the earlier ones.
    """
    if not tables:
        raise ValueError("nothing to publish")
    version = new_version_id()
    spark = next(iter(tables.values())).sparkSession
    held = _held(spark, root, onto) if onto else {}
    for name, df in tables.items():
        write_partitioned(df, version_path(root, version, name), (partition_by or {}).get(name, []))
        held[name] = [*(held.get(name, []) if name in extend else []), version]
    (spark.createDataFrame([(version, sorted(held), held)], _LOG)
     .coalesce(1).write.mode("append").parquet(f"{root.rstrip('/')}/_published"))
    return version


def current_version(spark: SparkSession, root: str) -> str | None:
    try:
        log = spark.read.schema(_LOG).parquet(f"{root.rstrip('/')}/_published")
    except AnalysisException:
        return None
    row = log.agg(F.max("version").alias("v")).first()
    return row["v"] if row else None


def _held(spark: SparkSession, root: str, version: str) -> dict[str, list[str]]:
    """For each table of a version, the versions that wrote its rows."""
    row = spark.read.schema(_LOG).parquet(f"{root.rstrip('/')}/_published").where(F.col("version") == version).first()
    if row is None:
        raise FileNotFoundError(f"version {version} isn't published under {root}")
    return dict(row["held"] or {name: [version] for name in row["tables"]})


def read_published(spark: SparkSession, root: str, table: str, version: str | None = None, schema: str | T.StructType | None = None) -> DataFrame:
    """A table of a published version (default: the current one). A ``schema`` is needed where the
    table may have no rows."""
    version = version or current_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"nothing published under {root}")
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(*[version_path(root, v, table) for v in _held(spark, root, version)[table]])


def read_current(spark: SparkSession, root: str, table: str) -> DataFrame:
    return read_published(spark, root, table)
