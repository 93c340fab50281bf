"""Row-level load rules of the star: which rule, if any, a raw row breaks.

Rules, in the order a failing row is labelled:

* ``not_null``      -- the key or a declared not-null column is null;
* ``width``         -- a string is longer than its declared width (code points, as stored);
* ``precision``     -- an amount is not exactly representable in its decimal type;
* ``duplicate_key`` -- the row's key is held by more than one row of the table;
* ``foreign_key``   -- (fact only) a non-null key has no row in its dimension.

Repeated keys are counted with map-side combining and joined back; dimension key
sets are broadcast when a count proves them small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.quality import decimal_misfit
from starmart.operators.repeated import KEY_SET_MAX_ROWS
from starmart.operators.wide import within_bound
from starmart.schema import TableSpec

RULES = ("not_null", "width", "precision", "duplicate_key", "foreign_key")


def _any(conditions: list[Column]) -> Column:
    out = F.lit(False)
    for c in conditions:
        out = out | F.coalesce(c, F.lit(False))
    return out


def with_duplicate_flag(df: DataFrame, spec: TableSpec, flag: str = "_dup") -> DataFrame:
    """Flag rows whose non-null key is held by more than one row.

    Key counts are combined map-side, so even a key held by a third of the rows costs
    one row per task before the shuffle; joining the repeated keys back is a
    shuffle join that adaptive execution may split (hot key) or turn into a broadcast
    (few repeated keys). Repeated keys can number in the billions on a large fact,
    so they are never collected.
    """
    key = spec.key
    repeated = (df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
                .where(F.col("_n") > 1).select(key, F.lit(True).alias(flag)))
    return (df.join(repeated, key, "left")
            .withColumn(flag, F.coalesce(F.col(flag), F.lit(False))))


def with_foreign_key_flag(df: DataFrame, spec: TableSpec, dimension_keys: dict[str, DataFrame],
                          flag: str = "_orphan") -> DataFrame:
    """``dimension_keys``: dimension table name -> one-column frame of its key values."""
    out = df
    parts = []
    key_sets = {fk: dimension_keys[dim].toDF(fk).distinct() for fk, dim in spec.foreign_keys.items()}
    small = within_bound(key_sets, KEY_SET_MAX_ROWS)
    for i, (fk, keys) in enumerate(key_sets.items()):
        hit = f"_hit{i}"
        keys = keys.withColumn(hit, F.lit(True))
        out = out.join(F.broadcast(keys) if small[fk] else keys, fk, "left")
        parts.append(F.col(fk).isNotNull() & F.col(hit).isNull())
    out = out.withColumn(flag, _any(parts))
    return out.drop(*[f"_hit{i}" for i in range(len(spec.foreign_keys))])


def check_rows(df: DataFrame, spec: TableSpec, dimension_keys: dict[str, DataFrame] | None = None,
               rule_col: str = "failed_rule", unique: bool = False) -> DataFrame:
    """``df`` (columns of ``spec`` and any others) plus ``rule_col``: the first rule broken, or null.
    ``unique`` says that no two rows share a key, so they aren't counted."""
    not_null = _any([F.col(c.name).isNull() for c in spec.columns if not c.nullable])
    width = _any([F.char_length(F.col(c.name)) > c.width for c in spec.columns if c.width])
    precision = _any([decimal_misfit(F.col(c.name), c.declared)
                      for c in spec.columns if c.declared.startswith("decimal")])
    checked = df.withColumn("_dup", F.lit(False)) if unique else with_duplicate_flag(df, spec)
    orphan = F.lit(False)
    if spec.foreign_keys and dimension_keys is not None:
        checked = with_foreign_key_flag(checked, spec, dimension_keys)
        orphan = F.col("_orphan")
    rule = (F.when(not_null, "not_null").when(width, "width").when(precision, "precision")
            .when(F.col("_dup"), "duplicate_key").when(orphan, "foreign_key"))
    return checked.withColumn(rule_col, rule).select(*df.columns, rule_col)


def to_declared(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Cast accepted raw rows to the declared warehouse types."""
    return df.select(*[F.col(c.name).cast(c.declared).alias(c.name) for c in spec.columns])
