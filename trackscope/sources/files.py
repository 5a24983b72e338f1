"""CSV and Parquet sources and sinks at the edges of the catalogue jobs."""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackscope.functions.text import null_if_missing

# CSV options that round-trip text exactly: doubled quotes, no trimming.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def csv_scan(spark: SparkSession, path: str, columns: Sequence[str] | None = None, multi_line: bool = False) -> DataFrame:
    """A headed CSV read as text columns, optionally only the named ones.

    ``multi_line`` allows quoted line breaks but stops the file from being
    split across tasks, so it is opt-in.
    """
    df = spark.read.options(**CSV_OPTIONS).option("multiLine", str(multi_line).lower()).csv(path)
    if columns:
        present = set(df.columns)
        df = df.select(*[F.col(c) if c in present else F.lit(None).cast("string").alias(c) for c in columns])
    return df.select(*[null_if_missing(c).alias(c) for c in df.columns])


def optional_source(spark: SparkSession, path: str | None, like: DataFrame, reader=csv_scan) -> DataFrame:
    """Read a second source; a missing or empty path gives an empty table shaped like ``like``."""
    if not path or not path_exists(spark, path):
        return like.limit(0)
    df = reader(spark, path)
    if not df.columns:
        return like.limit(0)
    return df


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, in any store that Spark reads."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new folder path under the shared checkpoint folder, for outputs of one run."""
    from trackscope.session import checkpoint_dir

    return os.path.join(checkpoint_dir(spark), f"{name}-{uuid.uuid4().hex}")


def write_table(df: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Overwrite ``output_dir/name`` as Parquet and return the written table."""
    path = os.path.join(output_dir, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite a headed CSV with doubled quotes and untrimmed values."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def write_table_and_csv(df: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Write Parquet once, then the CSV from the written table (no recomputation)."""
    written = write_table(df, output_dir, name)
    write_csv(written, os.path.join(output_dir, f"{name}_csv"))
    return written
