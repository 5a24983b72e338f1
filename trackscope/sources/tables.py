"""Reading the catalogue's Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One Parquet table of a catalogue folder, e.g. ``catalog_tracks``."""
    return spark.read.parquet(table_path(base_dir, name))


def spread_small_scan(df: DataFrame) -> DataFrame:
    """Round-robin a scan that yields fewer splits than the cluster has cores.

    Parquet splits at row groups, so a table held in one large row group is
    read by one task however many cores exist. For CPU-heavy per-row work
    that follows (parsing every text column), spreading the rows first costs
    one small exchange and uses every core. A large input already yields
    many splits and is left as it is.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)
