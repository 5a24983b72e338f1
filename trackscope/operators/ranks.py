"""Average ranks at scale.

A window ordered over a whole column would put that column in one task.
Instead values are counted per (group, value), assigned to ordered buckets
by approximate quantile boundaries, ranked by a running sum inside each
bucket, and offset by the total of the earlier buckets (a small table).
Boundaries only balance the work; ranks are exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackscope.session import materialize


def value_counts(long: DataFrame, groups: Sequence[str], value: str = "value", extra_counts: dict | None = None) -> DataFrame:
    """Rows per (groups, value), plus conditional counts from ``extra_counts`` {name: condition}."""
    aggs = [F.count(F.lit(1)).alias("cnt")]
    for name, cond in (extra_counts or {}).items():
        aggs.append(F.count_if(cond).alias(name))
    return long.where(F.col(value).isNotNull()).groupBy(*groups, value).agg(*aggs)


def average_ranks(counts: DataFrame, groups: Sequence[str], value: str = "value", buckets: int = 32) -> DataFrame:
    """Add ``rank``: the average 1-based rank of each distinct value within its group.

    ``counts`` has one row per (groups, value) with its row count ``cnt``.
    """
    groups = list(groups)
    # Boundaries, bucket sizes and ranks all read the counts.
    counts = materialize(counts, "counts")
    probs = F.array(*[F.lit(i / buckets) for i in range(1, buckets)])
    # Boundaries per group: groups x buckets values, bounded by the group count.
    bounds = counts.groupBy(*groups).agg(F.percentile_approx(value, probs, 1000).alias("_bounds"))
    tagged = counts.join(F.broadcast(bounds), groups).withColumn(
        "_bucket", F.size(F.filter(F.col("_bounds"), lambda b: b < F.col(value)))
    ).drop("_bounds")
    per_bucket = tagged.groupBy(*groups, "_bucket").agg(F.sum("cnt").alias("_bucket_rows"))
    earlier = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.withColumn("_offset", F.coalesce(F.sum("_bucket_rows").over(earlier), F.lit(0))).drop(
        "_bucket_rows"
    )
    within = Window.partitionBy(*groups, "_bucket").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    ranked = tagged.withColumn("_before", F.coalesce(F.sum("cnt").over(within), F.lit(0)))
    return (
        ranked.join(F.broadcast(offsets), groups + ["_bucket"])
        .withColumn(
            "rank",
            F.col("_offset").cast("double") + F.col("_before").cast("double") + (F.col("cnt").cast("double") + 1.0) / 2.0,
        )
        .drop("_bucket", "_before", "_offset")
    )


# Ranked values that are sent to all tasks at most, about 64 bytes each; features with more are joined by a shuffle.
MOST_SENT = 1_000_000
# A value that is joined by a shuffle is in less than this share of its scope's rows.
FREQUENT = 0.001


def rank_columns(df: DataFrame, scope: Sequence[str], key: str, features: Sequence[str]) -> DataFrame:
    """Replace each feature by its average rank within the scope (rows must be complete).

    The ranks are a table of distinct values. Those of features with few
    values are sent to all tasks, and the rows take them where they are. For
    each other feature the rows are shuffled once, whole, so that they need
    not be put together again.
    """
    scope = list(scope)
    entries = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features])
    long = df.select(*scope, F.explode(entries).alias("_u")).select(*scope, "_u.*")
    ranks = average_ranks(value_counts(long, scope + ["feature"]), scope + ["feature"])
    ranks = materialize(ranks.select(*scope, "feature", "value", "cnt", "rank"), "ranks")
    values = {r["feature"]: r["count"] for r in ranks.groupBy("feature").count().collect()}
    out, sent = df.select(*scope, key, *[F.col(f).cast("double").alias(f) for f in features]), 0
    for f in sorted(features, key=lambda f: values.get(f, 0)):
        own = ranks.where(F.col("feature") == f).select(*scope, F.col("value").alias(f), F.col("rank").alias(f"_{f}"), "cnt")
        sent += values.get(f, 0)
        if sent <= MOST_SENT:
            out = out.join(F.broadcast(own.drop("cnt")), scope + [f])
        else:
            out = _shuffled_ranks(out, own, scope, key, f)
        out = out.drop(f)
    return out.select(*scope, key, *[F.col(f"_{f}").alias(f) for f in features])


def _shuffled_ranks(rows: DataFrame, ranks: DataFrame, scope: list[str], key: str, feature: str) -> DataFrame:
    """The rows with the feature's rank, by a shuffle in which no value gathers many rows in one task.

    Frequent values, of which there can be few, get their ranks where they
    are. Their rows are spread by their key instead of the value.
    """
    total = ranks.groupBy(*scope).agg(F.sum("cnt").alias("_rows"))
    often = ranks.join(F.broadcast(total), scope).where(F.col("cnt") >= FREQUENT * F.col("_rows"))
    marked = rows.join(F.broadcast(often.select(*scope, feature, F.col(f"_{feature}").alias("_known"))), scope + [feature], "left")
    place = F.when(F.col("_known").isNull(), F.col(feature)).otherwise(F.col(key).cast("double"))
    joined = marked.withColumn(feature, place).join(ranks.drop("cnt"), scope + [feature], "left")
    return joined.withColumn(f"_{feature}", F.coalesce("_known", f"_{feature}")).drop("_known")
