"""Continuous versions of the wide table and of the running KPIs.

Sales arrive as Parquet files in a landing folder; the four dimension tables are
static and joined to each micro-batch (broadcast when a bounded count proves them
small). Every query keeps its progress in a checkpoint folder, so a stopped job
restarted with the same folders resumes where it stopped, without losing or
repeating a sale.

* The wide table goes to a Parquet file sink, whose commit log makes appends
  exactly-once.
* Monthly trend, quality counts and top products are streaming aggregations: Spark's
  state store keeps one running row per group (no watermark, so a sale arriving weeks
  late still lands in its own month). Each micro-batch's updated rows are written
  under ``batch_id=<n>``; replaying a batch overwrites the same folder, and the
  current table is the newest row per group.
* Headline KPIs need exact distinct counts, which one streaming aggregation cannot
  hold next to sums, so each micro-batch writes its additive partial sums and its
  distinct customer and product keys under ``batch_id=<n>``; the current KPIs fold
  them.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.numeric import round_half_even
from starmart.operators.kpis import HEADLINE_KPIS
from starmart.operators.measures import by_revenue, check_top_n, measure
from starmart.operators.wide import broadcast_max_rows, dimension_attributes, flatten, within_bound
from starmart.schema import FACT_SALES, WIDE_NAMES
from starmart.session import new_work_dir
from starmart.sources.star import Star, read_star

PRODUCT_KEYS = ["product_id", "product_name", "category"]


# --- sources and plumbing -------------------------------------------------------------

def read_sales_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Sales files arriving under ``source`` (a folder or a glob), with the fact's schema."""
    reader = spark.readStream.schema(FACT_SALES.raw_schema())
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def wide_stream(sales: DataFrame, dims: Star) -> DataFrame:
    """Streaming sales flattened exactly as the batch wide table."""
    spark = sales.sparkSession
    attributes = dimension_attributes(dims)
    return flatten(sales, attributes, within_bound(attributes, broadcast_max_rows(spark)))


def _run(writer, checkpoint: str) -> None:
    """Process everything available now, then stop."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def _write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    # Replaying a batch after a restart rewrites the same folder: idempotent.
    df.write.mode("overwrite").parquet(f"{root}/batch_id={batch_id}")


def _batches(spark: SparkSession, root: str, schema: str) -> DataFrame:
    try:
        return spark.read.parquet(root)
    except AnalysisException:
        return spark.createDataFrame([], f"{schema}, batch_id int")


def latest_per_group(spark: SparkSession, root: str, keys: list[str], values: list[str],
                     schema: str) -> DataFrame:
    """The newest written row of every group."""
    rows = _batches(spark, root, schema)
    return (rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("v"))
            .select(*keys, *[F.col(f"v.{c}").alias(c) for c in values]))


def _aggregate_stream(stream: DataFrame, root: str, checkpoint: str) -> None:
    _run(stream.writeStream.outputMode("update")
         .foreachBatch(lambda df, batch_id: _write_batch(df, root, batch_id)), checkpoint)


# --- wide table -----------------------------------------------------------------------------

def stream_sales_wide(spark: SparkSession, source: str, dims: Star, out_path: str,
                      checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Append the flattened sales stream to the stored wide table; return the table."""
    wide = wide_stream(read_sales_stream(spark, source, max_files_per_trigger), dims)
    _run(wide.writeStream.format("parquet").outputMode("append").option("path", out_path), checkpoint)
    return spark.read.parquet(out_path).select(*WIDE_NAMES)


# --- monthly trend --------------------------------------------------------------------------

MONTHLY_VALUES = ["total_revenue", "total_profit", "units", "transactions"]
MONTHLY_SCHEMA = "year_month string, total_revenue double, total_profit double, units bigint, transactions bigint"


def stream_monthly_trend(spark: SparkSession, source: str, dims: Star, root: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    wide = wide_stream(read_sales_stream(spark, source, max_files_per_trigger), dims)
    monthly = (wide.where(F.col("year_month").isNotNull()).groupBy("year_month")
               .agg(*[measure(m) for m in MONTHLY_VALUES]))
    _aggregate_stream(monthly, f"{root}/updates", f"{root}/checkpoint")
    return (latest_per_group(spark, f"{root}/updates", ["year_month"], MONTHLY_VALUES, MONTHLY_SCHEMA)
            .orderBy("year_month"))


# --- top products ----------------------------------------------------------------------------

PRODUCT_VALUES = ["total_revenue", "total_profit", "units"]
PRODUCT_SCHEMA = ("product_id bigint, product_name string, category string, total_revenue double, "
                  "total_profit double, units bigint")


def stream_top_products(spark: SparkSession, source: str, dims: Star, root: str, n: int = 10,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Running totals per product group in the state store; the top n of the full totals."""
    check_top_n(n)
    wide = wide_stream(read_sales_stream(spark, source, max_files_per_trigger), dims)
    filtered = wide
    for k in PRODUCT_KEYS:
        filtered = filtered.where(F.col(k).isNotNull())
    totals = filtered.groupBy(*PRODUCT_KEYS).agg(*[measure(m) for m in PRODUCT_VALUES])
    _aggregate_stream(totals, f"{root}/updates", f"{root}/checkpoint")
    current = latest_per_group(spark, f"{root}/updates", PRODUCT_KEYS, PRODUCT_VALUES, PRODUCT_SCHEMA)
    return current.orderBy(*by_revenue(PRODUCT_KEYS)).limit(n)


# --- quality counts ----------------------------------------------------------------------------

QUALITY_RULES = ("revenue_negative", "quantity_nonpositive", "null_customer", "null_product",
                 "null_seller", "null_date", "unknown_customer", "unknown_product", "unknown_seller",
                 "unknown_date")
_FK_RULE = {"customer_id": "customer", "product_id": "product", "seller_id": "seller", "date_id": "date"}


def _with_known_flags(sales: DataFrame, dims: Star) -> DataFrame:
    keysets = {"customer_id": dims.customers, "product_id": dims.products,
               "seller_id": dims.sellers, "date_id": dims.dates}
    out = sales
    for key, table in keysets.items():
        known = table.select(key).where(F.col(key).isNotNull()).distinct().withColumn(f"_known_{key}", F.lit(True))
        small = within_bound({key: known}, broadcast_max_rows(sales.sparkSession))[key]
        out = out.join(F.broadcast(known) if small else known, key, "left")
    return out


def stream_quality_counts(spark: SparkSession, source: str, dims: Star, root: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Running violation counts per rule over the sales stream (each sale counted once)."""
    flagged = _with_known_flags(read_sales_stream(spark, source, max_files_per_trigger), dims)
    rules = {
        "revenue_negative": F.col("revenue") < 0,
        "quantity_nonpositive": F.col("quantity") <= 0,
    }
    for key, name in _FK_RULE.items():
        rules[f"null_{name}"] = F.col(key).isNull()
        rules[f"unknown_{name}"] = F.col(key).isNotNull() & F.col(f"_known_{key}").isNull()
    counts = flagged.groupBy().agg(*[F.count_if(rules[r]).cast("bigint").alias(r) for r in QUALITY_RULES])
    _aggregate_stream(counts, f"{root}/updates", f"{root}/checkpoint")
    schema = ", ".join(f"{r} bigint" for r in QUALITY_RULES)
    latest = (_batches(spark, f"{root}/updates", schema)
              .agg(F.max_by(F.struct(*QUALITY_RULES), "batch_id").alias("v"))
              .select(*[F.coalesce(F.col(f"v.{r}"), F.lit(0)).cast("bigint").alias(r) for r in QUALITY_RULES]))
    position = F.array_position(F.array(*[F.lit(r) for r in QUALITY_RULES]), F.col("rule"))
    return latest.unpivot([], list(QUALITY_RULES), "rule", "violations").orderBy(position)


# --- headline KPIs ---------------------------------------------------------------------------------

_PARTIAL_SCHEMA = ("part string, customer_id bigint, product_id bigint, revenue double, profit double, "
                   "cost double, margin_sum double, margin_n bigint, ticket_n bigint, units bigint, "
                   "transactions bigint")


def _headline_partial(batch: DataFrame) -> DataFrame:
    """One job per micro-batch: additive sums (grand total) and the batch's distinct
    customer and product keys, as one grouping-sets aggregate."""
    sets = [[], [F.col("customer_id")], [F.col("product_id")]]
    return (batch.groupingSets(sets, "customer_id", "product_id").agg(
        F.grouping_id().alias("_gid"),
        F.sum("revenue").alias("revenue"), F.sum("profit").alias("profit"), F.sum("cost").alias("cost"),
        F.sum("margin_pct").alias("margin_sum"), F.count("margin_pct").alias("margin_n"),
        F.count("revenue").alias("ticket_n"), F.sum("quantity").cast("bigint").alias("units"),
        F.count(F.lit(1)).alias("transactions"))
        .select(F.when(F.col("_gid") == 3, "total").when(F.col("_gid") == 1, "customer")
                .otherwise("product").alias("part"), "*")
        .drop("_gid"))


def stream_headline_kpis(spark: SparkSession, source: str, dims: Star, root: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    wide = wide_stream(read_sales_stream(spark, source, max_files_per_trigger), dims)
    _run(wide.writeStream.outputMode("append").foreachBatch(
        lambda batch, batch_id: _write_batch(_headline_partial(batch), f"{root}/partials", batch_id)),
        f"{root}/checkpoint")
    partials = _batches(spark, f"{root}/partials", _PARTIAL_SCHEMA)
    total = F.col("part") == "total"

    def total_sum(c: str):
        return F.sum(F.when(total, F.col(c)))
    folded = partials.agg(
        F.coalesce(total_sum("revenue"), F.lit(0.0)).alias("total_revenue"),
        F.coalesce(total_sum("profit"), F.lit(0.0)).alias("total_profit"),
        F.coalesce(total_sum("cost"), F.lit(0.0)).alias("total_cost"),
        F.try_divide(total_sum("margin_sum"), total_sum("margin_n")).alias("avg_margin_pct"),
        F.try_divide(total_sum("revenue"), total_sum("ticket_n")).alias("avg_ticket"),
        F.coalesce(total_sum("units"), F.lit(0)).cast("bigint").alias("units"),
        F.coalesce(total_sum("transactions"), F.lit(0)).cast("bigint").alias("transactions"),
        F.count_distinct(F.when(F.col("part") == "customer", F.col("customer_id"))).cast("bigint")
        .alias("unique_customers"),
        F.count_distinct(F.when(F.col("part") == "product", F.col("product_id"))).cast("bigint")
        .alias("products_sold"))
    rounded = ("total_revenue", "total_profit", "total_cost", "avg_margin_pct", "avg_ticket")
    return folded.select(*[round_half_even(F.col(c)).alias(c) if c in rounded else F.col(c)
                           for c in HEADLINE_KPIS])


# --- (spark, star_dir) jobs ----------------------------------------------------------------------

def fact_source(star_dir: str) -> str:
    """The star's sales landing as a stream source (a folder of parts or a single file)."""
    return f"{star_dir.rstrip('/')}/fact_sales*.parquet"


def stream_sales_wide_job(spark: SparkSession, star_dir: str) -> DataFrame:
    work = new_work_dir(spark, "stream_sales_wide")
    return stream_sales_wide(spark, fact_source(star_dir), read_star(spark, star_dir),
                             f"{work}/sales_wide", f"{work}/checkpoint")


def stream_monthly_trend_job(spark: SparkSession, star_dir: str) -> DataFrame:
    return stream_monthly_trend(spark, fact_source(star_dir), read_star(spark, star_dir),
                                new_work_dir(spark, "stream_monthly_trend"))


def stream_headline_kpis_job(spark: SparkSession, star_dir: str) -> DataFrame:
    return stream_headline_kpis(spark, fact_source(star_dir), read_star(spark, star_dir),
                                new_work_dir(spark, "stream_headline_kpis"))


def stream_quality_counts_job(spark: SparkSession, star_dir: str) -> DataFrame:
    return stream_quality_counts(spark, fact_source(star_dir), read_star(spark, star_dir),
                                 new_work_dir(spark, "stream_quality_counts"))


def stream_top_products_job(spark: SparkSession, star_dir: str) -> DataFrame:
    return stream_top_products(spark, fact_source(star_dir), read_star(spark, star_dir),
                               new_work_dir(spark, "stream_top_products"))

