"""History of records that are fetched again and again: which values held from when to when.

A fetch is one row with the record's id, when it was fetched and the values
it had. Runs of equal values become versions. A record that is fetched very
often never sits in one task: its fetches are compared within an hour at a
time, and the hours are joined by their edges.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trackscope.operators.payloads import has_id

VERSION_VALUES = ("name", "popularity", "duration_ms", "explicit", "release_date")
FETCH_KEY = ("origin", "seq")
_ORDER = ("fetched_at", "origin", "seq")


def fetches(records: DataFrame, origin: int) -> DataFrame:
    """The fetches in a table of track records; ``origin`` orders tables that were fetched at the same time."""
    return records.where(has_id()).select(
        "id", "fetched_at", F.lit(origin).alias("origin"), "seq",
        "name", "popularity", "duration_ms", "explicit", F.col("album.release_date").alias("release_date"),
    )


def versions(log: DataFrame, values: Sequence[str] = VERSION_VALUES) -> DataFrame:
    """One row per longest run of consecutive fetches with the same values, numbered from 1 per id.

    Nulls equal each other. ``valid_to`` is the start of the next version,
    null for the last one. The order in which fetches come in is of no
    account, and a fetch that is given twice counts once.
    """
    state = F.struct(*values)
    rows = log.dropDuplicates(list(FETCH_KEY)).select(
        "id", F.date_trunc("hour", "fetched_at").alias("hour"), F.struct(*_ORDER).alias("at"), state.alias("state")
    )
    in_hour = Window.partitionBy("id", "hour").orderBy("at")
    changed = ~F.lag("state").over(in_hour).eqNullSafe(F.col("state"))
    runs = (
        rows.withColumn("run", F.sum(changed.cast("int")).over(in_hour.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("id", "hour", "run")
        .agg(F.min("at").alias("at"), F.count(F.lit(1)).alias("fetches"), F.first("state").alias("state"))
    )
    # An hour's first run goes on with the last one of the hour before if the values are the same.
    edges = runs.groupBy("id", "hour").agg(
        F.max("run").alias("runs"), F.min_by("state", "run").alias("first"), F.max_by("state", "run").alias("last")
    )
    by_hour = Window.partitionBy("id").orderBy("hour")
    goes_on = F.coalesce(F.lag("last").over(by_hour).eqNullSafe(F.col("first")) & F.lag("runs").over(by_hour).isNotNull(), F.lit(False)).cast("int")
    before = F.sum(F.col("runs") - F.col("goes_on")).over(by_hour.rowsBetween(Window.unboundedPreceding, 0)) - F.col("runs")
    offsets = edges.withColumn("goes_on", goes_on).select("id", "hour", before.alias("before"))
    numbered = (
        runs.join(offsets, ["id", "hour"])
        .groupBy("id", (F.col("before") + F.col("run")).cast("int").alias("version"))
        .agg(F.min("at.fetched_at").alias("valid_from"), F.sum("fetches").alias("fetches"), F.first("state").alias("state"))
    )
    following = numbered.select("id", (F.col("version") - 1).alias("version"), F.col("valid_from").alias("valid_to"))
    return numbered.join(following, ["id", "version"], "left").select(
        "id", "version", "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"), "fetches",
        *[F.col(f"state.{v}").alias(v) for v in values],
    )


def _updates(spark: SparkSession, folder: str) -> list[int]:
    """Numbers of the finished updates of a written history."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder, "update-*/versions/_SUCCESS")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(int(s.getPath().getParent().getParent().getName().split("-")[1]) for s in found or [])


def update_history(log: DataFrame, folder: str, values: Sequence[str] = VERSION_VALUES) -> DataFrame:
    """Bring a written history up to date with newly fetched records, late ones included, and return it.

    Each update adds the fetches it did not know and writes all versions
    anew: those of ids without new fetches as they were, the others worked
    out again from all their fetches. So any split of the fetches into
    updates, in any order, ends in the same history. An update that fails
    leaves the one before in force; earlier updates stay on disk.
    """
    spark = log.sparkSession
    done = _updates(spark, folder)
    target = os.path.join(folder, f"update-{done[-1] + 1 if done else 0:06d}")
    known = [os.path.join(folder, f"update-{n:06d}", "fetches") for n in done]
    new = log.dropDuplicates(list(FETCH_KEY))
    if known:
        new = new.join(spark.read.parquet(*known).select(*FETCH_KEY), list(FETCH_KEY), "left_anti")
    new.write.mode("overwrite").parquet(os.path.join(target, "fetches"))
    new = spark.read.parquet(os.path.join(target, "fetches"))
    if known:
        touched = new.select("id").distinct()
        every = spark.read.parquet(*known).join(touched, "id", "left_semi").unionByName(new)
        old = spark.read.parquet(os.path.join(folder, f"update-{done[-1]:06d}", "versions"))
        out = old.join(touched, "id", "left_anti").unionByName(versions(every, values))
    else:
        out = versions(new, values)
    out.write.mode("overwrite").parquet(os.path.join(target, "versions"))
    return spark.read.parquet(os.path.join(target, "versions"))
