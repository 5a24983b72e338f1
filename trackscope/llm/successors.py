"""Documents beside the one that follows them by id, without one task for the whole order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

IDS_IN_RANGE = 250
MOST_RANGES = 1 << 16
SAMPLE_PER_RANGE = 16


def _bounds(docs: DataFrame, ranges: int, n: int) -> list[int]:
    """Ids that cut the documents into ranges of about equally many, from a sample of them."""
    share = min(1.0, SAMPLE_PER_RANGE * ranges / max(1, n))
    sampled = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30))).select("doc_id")
    ids = sorted(sampled.toPandas()["doc_id"].tolist())
    return sorted({ids[len(ids) * i // ranges] for i in range(1, ranges)}) if ids else []


def with_next(docs: DataFrame) -> DataFrame:
    """Each document (doc_id, text) with the text that follows it by id, the first one's after the last.

    Rows come in a ``range`` of ids, at their ``place`` in it. The first
    document of the next range stands at the end of each as a ``copy``, so
    what is worked out for a document is there for the one before it too.
    Ids are never null; rows with equal ids follow each other by their text.
    A single document follows itself.
    """
    n = docs.count()
    ranges = min(MOST_RANGES, max(1, n // IDS_IN_RANGE))
    bounds = F.split(F.lit(",".join(map(str, _bounds(docs, ranges, n)))), ",").try_cast("array<bigint>")
    # A binary search: how many bounds are not above the id.
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(ranges.bit_length()))])
    found = F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(bounds, at + step - 1) <= F.col("doc_id"), at + step).otherwise(at))
    ranged = docs.select("doc_id", "text", found.alias("range"))
    firsts = ranged.groupBy("range").agg(F.min("doc_id").alias("doc_id"))
    before = F.coalesce(F.lag("range").over(Window.orderBy("range")), F.max("range").over(Window.partitionBy()))
    firsts = firsts.select("doc_id", before.alias("before"))  # one row a range
    places = F.array(F.struct("range", F.lit(False).alias("copy")), F.struct(F.col("before").alias("range"), F.lit(True).alias("copy")))
    placed = F.when(F.col("before").isNull(), F.slice(places, 1, 1)).otherwise(places)
    rows = ranged.join(F.broadcast(firsts), "doc_id", "left").select("doc_id", "text", F.inline(placed))
    inside = Window.partitionBy("range").orderBy("copy", "doc_id", "text")
    return rows.withColumns({"place": F.row_number().over(inside), "next_text": F.lead("text", 1, "").over(inside)})
