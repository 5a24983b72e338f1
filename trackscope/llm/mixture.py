"""Mixing the sources of a corpus to target weights, to the word.

Every document gets a random key from its id. Within each source, documents
are ordered by key in ranges of keys; prefix sums over the ranges and within
them say where each document's words lie, and the source is cut where its
budget ends. A source whose budget exceeds its size is taken once over
before the cut.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackscope.session import materialize

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_EPOCHS = 2
RANGE_ROWS = 10_000
WORD = r"[^\x20\x09-\x0D]+"


def _key(id_col: str, text_col: str) -> Column:
    """A random number for each document; rows with the same id are told apart by their texts."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(20), F.col(id_col), F.col(text_col)), 1)


def budgets(
    sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most_epochs: float = MOST_EPOCHS
) -> DataFrame:
    """Each source's target: its weight's part of ``share`` times all words, at most ``most_epochs`` times its size.

    ``sizes`` has one row per source (source, source_size). Weights go to the
    sources in code-point order, null last, repeating. What a source cannot
    take is shared among the others by weight: the level of words per unit of
    weight rises until everything is placed.
    """
    every = Window.partitionBy()
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), place % len(weights) + 1))
    most = F.col("source_size") * float(most_epochs)
    by_ratio = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    full = F.coalesce(F.sum("most").over(by_ratio.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(by_ratio.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(every) * share - full) / rest
    levels = weighed.withColumn("most", most).withColumn("level", level)
    target = F.least("most", F.col("weight") * F.max("level").over(every))
    return levels.select("source", "source_size", target.alias("target"))


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """One row per document: doc_id, source, size, source_size, target, taken, epochs and its key.

    ``size`` counts words, 0 for a null text; ``taken`` counts the words that
    the mix takes, repeats included. The last document of a source is taken
    in part, so that a source's words sum to its target, rounded down. Null
    sources form a source of their own. Repeated rows count each; runs over
    the same rows agree; an empty table gives no rows.
    """
    size = F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long")
    sized = docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), size.alias("size"), _key(id_col, text_col).alias("key"))
    sized = materialize(sized, "sizes")
    sources = materialize(sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n")), "sources")
    most = sources.agg(F.max("n")).first()[0] or 0
    bits = max(1, math.ceil(math.log2(most / RANGE_ROWS))) if most > RANGE_ROWS else 1

    sized = sized.withColumn("range", F.shiftright("key", 63 - bits))
    by_range = sized.groupBy("source", "range").agg(F.sum("size").alias("words"))
    before = F.sum("words").over(Window.partitionBy("source").orderBy("range")) - F.col("words")
    ranges = by_range.select("source", "range", before.alias("before"))
    planned = _join(ranges, budgets(sources), ["source"])
    placed = _join(sized, materialize(planned, "budgets"), ["source", "range"])

    in_range = Window.partitionBy("source", "range").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    start = F.col("before") + F.sum("size").over(in_range) - F.col("size")
    budget = F.floor("target")
    epochs = F.when(F.col("source_size") > 0, F.expr("floor(target) div source_size")).otherwise(0)
    part = F.greatest(F.lit(0), F.least(F.col("size"), budget - F.col("epochs") * F.col("source_size") - F.col("start")))
    rows = placed.withColumns({"start": start, "epochs": epochs}).withColumn("taken", F.col("epochs") * F.col("size") + part)
    return rows.select("doc_id", "source", "size", "source_size", "target", "taken", "epochs", "key")


def _join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join on keys of which null equals null."""
    named = right.withColumnsRenamed({k: f"_{k}" for k in keys})
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    return left.join(named, same).drop(*(f"_{k}" for k in keys))


def take_mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The mixed corpus: every document as often as the mix takes it, whole, with all its columns.

    The document at a source's cut is kept whole, and so are rows that equal
    it in id and text. Each source is cut at one key, so the texts themselves
    are not shuffled. Columns may have any names.
    """
    taken = mix(docs, id_col, text_col, source_col)
    extra = F.when(F.col("taken") > F.col("epochs") * F.col("size"), F.col("key"))
    cuts = taken.groupBy("source").agg(F.max("epochs").alias("epochs"), F.coalesce(F.max(extra), F.lit(-1)).alias("cut"))
    cuts = materialize(cuts, "cuts")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), F.col(source_col).alias("source"), _key(id_col, text_col).alias("key"))
    times = F.col("epochs") + F.when(F.col("key") <= F.col("cut"), 1).otherwise(0)
    joined = _join(rows, cuts, ["source"])
    return joined.select("doc", F.explode(F.array_repeat(F.lit(0), times.cast("int")))).select("doc.*")
