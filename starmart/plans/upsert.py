"""Idempotent, restartable merge of sales batches into a sales table keyed by sale id.

The stored table keeps every distinct version of every sale row (all eleven columns,
null equal to null), bucketed by sale id. Merging a batch adds the versions that aren't
stored yet; stored rows are never written again. Because the result is a set union,
merging does not depend on batch split or order, and a redelivered batch changes nothing.

Buckets are ranges of sale ids. Ids rise with time, so a batch of new sales touches few, and
only stored ids of these are looked up.

Restart safety: the rows to add are first staged in a fresh folder, which a log then records
as complete; they are put into the merge's own part of each bucket (dynamic partition
overwrite, so doing it twice adds nothing), and finally the batch id is logged as processed. A stop before the first log
entry leaves nothing but an unused folder. After a stop between the two, the next merge of
any batch first finishes the staged one, so no later work is built on or overwritten by
half a merge. A stop at any step neither loses nor doubles a row.

Reads: the sales table (one row per sale id whose versions all agree) and the
conflicts table (every version of ids that arrived in two or more versions).
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.repeated import repeated_keys, split_by_keys, split_repeated
from starmart.plans.publish import write_partitioned
from starmart.schema import FACT_SALES

BUCKET_IDS = 5_000_000


def _bucket(bucket_ids: int):
    return F.coalesce(F.floor(F.col("sale_id") / F.lit(bucket_ids)), F.lit(-1)).cast("bigint")


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).limit(1).collect()
        return True
    except AnalysisException:
        return False


def _log(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The log ``name``: a batch id and a folder for each entry."""
    schema = "batch_id string, folder string"
    try:
        return spark.read.schema(schema).parquet(f"{root}/{name}")
    except AnalysisException:
        return spark.createDataFrame([], schema)


def _record(spark: SparkSession, root: str, name: str, batch_id: str, folder: str) -> None:
    (spark.createDataFrame([(batch_id, folder)], "batch_id string, folder string")
     .coalesce(1).write.mode("append").parquet(f"{root}/{name}"))


def stage_batch(batch: DataFrame, batch_id: str, root: str, bucket_ids: int = BUCKET_IDS) -> str:
    """Write the versions that ``batch`` adds to the stored ones, and log them as complete."""
    spark = batch.sparkSession
    incoming = batch.select(*FACT_SALES.names)
    if _exists(spark, f"{root}/versions"):
        # At most one value for each range of ids.
        touched = [r["bucket"] for r in incoming.select(_bucket(bucket_ids).alias("bucket")).distinct().collect()]
        stored = spark.read.parquet(f"{root}/versions").where(F.col("bucket").isin(touched)).select(*FACT_SALES.names)
        # Only rows whose id comes again, in the batch or from the stored rows, can be there already.
        again = repeated_keys(stored.select("sale_id").union(incoming.select("sale_id")), "sale_id")
        once, shared = split_by_keys(incoming, "sale_id", again)
        added = once.union(shared.subtract(split_by_keys(stored, "sale_id", again)[1]))
    else:
        once, shared = split_repeated(incoming, "sale_id")
        added = once.union(shared.distinct())
    name = uuid.uuid4().hex
    folder = f"{root}/staging/{name}"
    write_partitioned(added.withColumn("bucket", _bucket(bucket_ids)).withColumn("merge", F.lit(f"m{name}")), folder, ["bucket", "merge"])
    _record(spark, root, "staged", batch_id, folder)
    return folder


def finish_staged(spark: SparkSession, root: str) -> None:
    """Put staged rows in place and log their batch; there is one such batch at most."""
    open_batches = _log(spark, root, "staged").join(_log(spark, root, "processed"), ["batch_id", "folder"], "left_anti")
    for row in open_batches.collect():
        staged = spark.read.schema(FACT_SALES.raw_schema().add("bucket", "long").add("merge", "string")).parquet(row["folder"])
        write_partitioned(staged, f"{root}/versions", ["bucket", "merge"], mode="overwrite")
        _record(spark, root, "processed", row["batch_id"], row["folder"])


def merge_batch(batch: DataFrame, batch_id: str, root: str, bucket_ids: int = BUCKET_IDS) -> bool:
    """Merge one batch of fact rows; False when the batch was already merged."""
    spark = batch.sparkSession
    finish_staged(spark, root)
    if not _log(spark, root, "processed").where(F.col("batch_id") == batch_id).isEmpty():
        return False
    folder = stage_batch(batch, batch_id, root, bucket_ids)
    finish_staged(spark, root)
    # The staged copy was made by this call and is no longer read.
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
    return True


def _by_agreement(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """(versions that are the only one of their sale id, versions of ids that have several)."""
    try:
        stored = spark.read.parquet(f"{root}/versions").select(*FACT_SALES.names)
    except AnalysisException:
        nothing = spark.createDataFrame([], FACT_SALES.raw_schema())
        return nothing, nothing
    return split_repeated(stored, "sale_id")


def current_sales(spark: SparkSession, root: str) -> DataFrame:
    """One row per sale id whose versions all agree."""
    return _by_agreement(spark, root)[0]


def conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct version of sale ids that arrived in conflicting versions."""
    return _by_agreement(spark, root)[1]


def write_conflicts(spark: SparkSession, root: str) -> None:
    conflicts(spark, root).write.mode("overwrite").parquet(f"{root}/conflicts")
