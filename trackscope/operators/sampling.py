"""Row samples with explicit seeds, and group-size statistics.

Randomness is a seeded ``xxhash64`` of a row key, so samples are
reproducible, need no driver-side state, and agree across reruns and
executor losses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackscope.config import SEED


def random_key(key: str = "line_no", seed: int = SEED) -> Column:
    """A seeded pseudo-random order key for the rows."""
    return F.xxhash64(F.lit(seed), F.col(key))


def modal_group_size(df: DataFrame, key: str = "year", default: int = 2000) -> DataFrame:
    """The most common rows-per-key count, ties to the smallest; empty input gives ``default``."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return counts.agg(F.mode("n", True).alias("m")).select(
        F.coalesce(F.col("m"), F.lit(default)).cast("bigint").alias("tracks_per_year")
    )


def sample_n(
    df: DataFrame,
    n: int = 10000,
    key: str = "line_no",
    seed: int = SEED,
    x: str | None = None,
    y: str | None = None,
    few_below: int = 100,
) -> DataFrame:
    """Exactly min(n, rows) distinct rows, each equally likely.

    With axes ``x`` and ``y``, rows null in either are dropped first.
    ``few`` flags that fewer than ``few_below`` rows were available. The
    top-n by a seeded hash is planned as a bounded top-k, not a full sort.
    """
    pool = df.dropna(subset=[c for c in (x, y) if c])
    available = pool.agg(F.count(F.lit(1)).alias("_available"))
    picked = pool.withColumn("_r", random_key(key, seed)).orderBy("_r", key).limit(n).drop("_r")
    return picked.crossJoin(F.broadcast(available)).withColumn(
        "few", F.col("_available") < few_below
    ).drop("_available")


def per_key_quota(df: DataFrame, budget: int, key: str = "year") -> int:
    """floor(budget / distinct keys), at least 1 (one scalar reaches the driver)."""
    keys = df.select(F.countDistinct(key)).first()[0] or 0
    return max(1, budget // keys) if keys else 1


def stratified_sample(
    df: DataFrame,
    budget: int = 100000,
    key: str = "year",
    row_key: str = "line_no",
    seed: int = SEED,
) -> DataFrame:
    """Up to floor(budget / distinct keys) random rows per key; unused quota is not passed on.

    The quota is a literal bound on ``row_number``, so Spark plans a window
    group limit that keeps only each partition's top rows of a key before the
    shuffle; a hot key never moves whole.
    """
    quota = per_key_quota(df, budget, key)
    spark = df.sparkSession
    threshold = int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold", "1000"))
    if threshold < quota:
        spark.conf.set("spark.sql.optimizer.windowGroupLimitThreshold", str(quota))
    order = Window.partitionBy(key).orderBy(random_key(row_key, seed), F.col(row_key))
    return df.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= quota).drop("_rank")
