"""Render logged conversations as training text, without the snapshots that later ones extend.

Chat logs often hold one row set per reply, so a conversation also appears as each of its own
beginnings. A rolling hash over the turns identifies every beginning of every conversation; those
logged conversations that equal a proper beginning of another one are dropped by an anti-join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def maximal_conversations(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn",
                          role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row for each distinct conversation that no other one continues: the smallest id that
    logged it, ``n_turns``, ``copies`` (how many ids logged it) and ``rendered``.

    Turns are ordered by ``turn_col`` (nulls first), then role and text. A turn row that is
    repeated counts once. Null roles and texts equal only nulls and render as ``user`` and an
    empty text. Rows without a conversation id belong to none and are ignored, as are other
    columns. Equal texts under different roles are different turns.
    """
    rows = turns.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(turn_col).alias("turn"), F.col(role_col).alias("role"),
        F.col(text_col).alias("text")).distinct()
    order = Window.partitionBy("id").orderBy("turn", "role", "text")
    placed = rows.withColumn("at", F.row_number().over(order))
    # Each turn's hash holds its position, so xor keeps the order; two hashes make 128 bits.
    turn = [F.col("at"), F.col("role").isNull(), F.col("text").isNull(), F.col("role"), F.col("text")]
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    beginnings = (placed.withColumns({"h1": F.xxhash64(F.lit(1), *turn), "h2": F.xxhash64(F.lit(2), *turn)})
                  .select("id", "at", F.bit_xor("h1").over(running).alias("h1"), F.bit_xor("h2").over(running).alias("h2"),
                          F.lead("at").over(order).isNull().alias("whole")))
    key = ["at", "h1", "h2"]
    logged = beginnings.where("whole").groupBy(*key).agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    continued = beginnings.where("not whole").select(*key).distinct()
    kept = logged.join(continued, key, "left_anti").select("id", F.col("at").alias("n_turns"), "copies")
    lines = F.transform(F.array_sort(F.collect_list(F.struct("at", "role", "text"))), render_turn)
    return (placed.join(kept, "id").groupBy("id")
            .agg(F.first("n_turns").alias("n_turns"), F.first("copies").alias("copies"),
                 F.array_join(lines, "").alias("rendered"))
            .withColumnRenamed("id", id_col))


def render_turn(turn):
    """``<|im_start|>role``, the text and ``<|im_end|>``. These two markers are broken up inside a text,
    so that it can't pose as another turn."""
    plain = lambda c, default: F.regexp_replace(F.coalesce(c, F.lit(default)), r"<\|(?=im_(start|end)\|>)", "< |")
    return F.concat(F.lit("<|im_start|>"), plain(turn["role"], "user"), F.lit("\n"), plain(turn["text"], ""),
                    F.lit("<|im_end|>\n"))
