"""Delete runs of lines that repeat earlier ones.

The corpus is a sequence of line ids. Its suffixes are grouped by prefix doubling: suffixes that
share their first line, then their first 2, 4, 8, ... lines. The groups of one depth are the suffix
array's longest-common-prefix intervals of that depth, and each is named by its earliest suffix.
Suffixes alone in their group repeat nothing and are left out from there on, so each step works on
less. Two overlapping groups of a power of two identify a run of any length between.

A run counts if its lines have ``min_chars`` characters or more together. Every maximal repeated run
is the union of the shortest such runs that start or end at each of its lines, so only those are
looked up. Groups are aggregated before the shuffle and joined back to their rows, so a line that a
third of the corpus shares is never gathered in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.words import slices
from starmart.session import free_name, shared_dir

_LINE_BYTES = np.ones(256, bool)
_LINE_BYTES[ord("\n")] = False
_LINE = "id long, version long, line int, hash long, chars long, lengths array<int>"
PLACE = ["id", "version", "line"]


def _lines(min_chars: int):
    """Each text's lines (empty ones aside), with the lengths in lines of the runs to look up there."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, found in slices(batch.column(2), _LINE_BYTES):
                chars = np.concatenate([[0], np.cumsum((found.data & 0xC0) != 0x80)])
                size = chars[found.stop] - chars[found.begin]
                text, line = found.text_of(), np.arange(len(size))
                after = np.cumsum(size)
                before, first = after - size, (found.ends - found.counts)[text]
                end = np.searchsorted(after, before + min_chars)  # last line of the shortest run from here
                fits = end < found.ends[text]
                start = np.searchsorted(before, after - min_chars, "right") - 1  # first line of the one to here
                whole = start >= first
                runs = np.unique(np.concatenate([np.column_stack([line, end - line + 1])[fits],
                                                 np.column_stack([start, line - start + 1])[whole]]), axis=0)
                cuts = np.searchsorted(runs[:, 0], np.arange(len(size) + 1))
                yield pa.record_batch([
                    batch.column(0).take(pa.array(at + text)), batch.column(1).take(pa.array(at + text)),
                    pa.array((line - first).astype(np.int32)), pa.array(found.hashes.view(np.int64)),
                    pa.array(size.astype(np.int64)),
                    pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), pa.array(runs[:, 1].astype(np.int32)))],
                    ["id", "version", "line", "hash", "chars", "lengths"])

    return run


def _grouped(rows: DataFrame, key: list[str]) -> DataFrame:
    """The rows whose ``key`` occurs again, with ``first``: the earliest place that has it."""
    names = (rows.groupBy(*key).agg(F.min(F.struct(*PLACE)).alias("first"), F.count("*").alias("times"))
             .where("times > 1").drop("times"))
    return rows.drop("first").join(names.withColumnsRenamed({k: f"_{k}" for k in key}),
                                   [F.col(k) == F.col(f"_{k}") for k in key]).drop(*(f"_{k}" for k in key))


def repeated_runs(lines: DataFrame, min_chars: int) -> DataFrame:
    """``id``, ``version``, ``line`` and ``length`` of the runs that occur earlier in the corpus."""
    depth, found = 1, []
    level = _grouped(lines, ["hash", "chars"]).select(*PLACE, "lengths", "first").checkpoint()
    while True:
        runs = level.select(*PLACE, "first", F.explode("lengths").alias("length")).where(
            (F.col("length") >= depth) & (F.col("length") < 2 * depth))
        # The last `depth` lines of a run, where they repeat too.
        tail = level.select("id", "version", F.col("line").alias("_at"), F.col("first").alias("rest"))
        longer = runs.where(F.col("length") > depth).withColumn("_at", F.col("line") + F.col("length") - depth)
        longer = longer.join(tail, ["id", "version", "_at"]).withColumnRenamed("first", "head")
        copies = [c.where(F.struct(*PLACE) != F.col("first")).select(*PLACE, "length")
                  for c in (runs.where(F.col("length") == depth), _grouped(longer, ["head", "rest", "length"]))]
        found.append(copies[0].unionByName(copies[1]).checkpoint())  # else one plan holds the joins of all depths
        depth *= 2
        if depth > min_chars:  # every line has a character
            break
        ahead = Window.partitionBy("id", "version").orderBy("line").rangeBetween(depth // 2, depth // 2)
        pairs = level.withColumn("rest", F.max("first").over(ahead)).where("rest is not null")
        level = (_grouped(pairs.withColumnRenamed("first", "head"), ["head", "rest"])
                 .select(*PLACE, "lengths", "first").checkpoint())
        if level.isEmpty():
            break
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out


def remove_repeated_lines(docs: DataFrame, min_chars: int = 50, id_col: str = "doc_id", text_col: str = "text",
                          removed_col: str = "removed_lines") -> DataFrame:
    """``docs`` without the lines of each run, of ``min_chars`` characters or more, that also occurs
    earlier: in a text with a smaller id or further up. ``removed_col`` says how many lines went.

    Runs are judged on the input and may hold one line or many; empty lines are neither compared
    nor deleted. Null texts stay null. Ids are integers, null ids come first, and rows with one id
    but different texts are different documents; fully repeated rows are treated alike. A column of
    ``docs`` named ``removed_col`` is replaced.
    """
    shared_dir(docs.sparkSession)  # the groups of each depth are checkpointed there
    own_id, version, found = (free_name(docs.columns, n) for n in ("id_key", "version_key", "runs_found"))
    keyed = docs.drop(removed_col).withColumns({
        own_id: F.coalesce(F.col(id_col).cast("long"), F.lit(-(2**63))), version: F.xxhash64(F.col(text_col))})
    lines = keyed.select(own_id, version, F.col(text_col).cast("string")).mapInArrow(_lines(min_chars), _LINE)
    runs = (repeated_runs(lines, min_chars).groupBy(F.col("id").alias(own_id), F.col("version").alias(version))
            .agg(F.collect_set(F.struct("line", "length")).alias(found)))
    fields = [f for f in docs.schema if f.name != removed_col]
    names = [f.name for f in fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, removed = [], []
            for text, runs in zip(batch.column(text_col).to_pylist(), batch.column(found).to_pylist()):
                gone = {i for r in runs or () for i in range(r["line"], r["line"] + r["length"])}
                if gone:
                    rows, at, kept = text.split("\n"), 0, []
                    for row in rows:
                        if not row or at not in gone:
                            kept.append(row)
                        at += bool(row)
                    text = "\n".join(kept)
                texts.append(text)
                removed.append(len(gone))
            columns = [pa.array(texts, pa.string()) if n == text_col else batch.column(n) for n in names]
            yield pa.record_batch([*columns, pa.array(removed, pa.int64())], [*names, removed_col])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in fields), f"`{removed_col}` long"])
    return keyed.join(runs, [own_id, version], "left").drop(own_id, version).mapInArrow(run, schema)
