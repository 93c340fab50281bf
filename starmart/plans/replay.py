"""Load quarantined sales whose missing dimension rows have arrived since."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.load_rules import check_rows, to_declared, with_foreign_key_flag
from starmart.plans.publish import current_version, new_version_id, publish, read_published
from starmart.plans.warehouse import QUARANTINE, quarantine_rows
from starmart.schema import FACT_SALES, STAR


def replay_quarantine(spark: SparkSession, target_root: str, corrections: dict[str, DataFrame]) -> DataFrame:
    """Add corrected dimension rows to the star that ``load_star_with_quarantine`` published under
    ``target_root``, and load the quarantined sales that only lacked them. Returns these sales as they
    were delivered.

    ``corrections`` maps dimension tables to raw rows. They have to keep the load rules: a row that
    breaks one, or whose key is already loaded, is quarantined. Sales with a key that is still unknown
    stay where they are. All changes become visible in one step, and only added rows and the quarantine
    are written, so a replay that is stopped and repeated loads no sale twice.
    """
    version = current_version(spark, target_root)
    if version is None:
        raise FileNotFoundError(f"no star loaded under {target_root}")
    read = lambda spec: read_published(spark, target_root, spec.name, version, spec.declared_schema())
    staging = f"{target_root.rstrip('/')}/staging/{new_version_id()}"
    added, keys, rejected = {}, {}, []
    for spec in STAR:
        if spec is FACT_SALES:
            continue
        keys[spec.name] = read(spec).select(spec.key)
        if spec.name in corrections:
            checked = check_rows(corrections[spec.name].select(*spec.names).distinct(), spec)
            known = keys[spec.name].withColumn("known", F.lit(True))
            rule = F.coalesce("failed_rule", F.when(F.col("known"), "duplicate_key"))
            checked.join(known, spec.key, "left").withColumn("failed_rule", rule).drop("known").write.parquet(f"{staging}/{spec.name}")
            judged = spark.read.schema(checked.schema).parquet(f"{staging}/{spec.name}")
            good = judged.where(F.col("failed_rule").isNull())
            added[spec.name] = to_declared(good, spec)
            keys[spec.name] = keys[spec.name].union(good.select(spec.key))
            rejected.append(quarantine_rows(judged.where(F.col("failed_rule").isNotNull()), spec))
    quarantine = read_published(spark, target_root, "quarantine", version, QUARANTINE)
    waiting = (F.col("table_name") == FACT_SALES.name) & (F.col("rule") == "foreign_key")
    sales = quarantine.where(waiting).select(F.from_json("raw_row", FACT_SALES.raw_schema()).alias("sale")).select("sale.*")
    with_foreign_key_flag(sales, FACT_SALES, keys, "orphan").write.parquet(f"{staging}/{FACT_SALES.name}")
    judged = spark.read.schema(FACT_SALES.raw_schema().add("orphan", "boolean")).parquet(f"{staging}/{FACT_SALES.name}")
    recovered = judged.where(~F.col("orphan")).select(*FACT_SALES.names)
    added[FACT_SALES.name] = to_declared(recovered, FACT_SALES)
    left = quarantine_rows(judged.where("orphan").withColumn("failed_rule", F.lit("foreign_key")), FACT_SALES)
    publish({**added, "quarantine": reduce(DataFrame.union, [quarantine.where(~waiting), left, *rejected])},
            target_root, onto=version, extend=added)
    return recovered
