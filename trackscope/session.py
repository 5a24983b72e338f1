"""Session helpers: shipping this package to executors and the checkpoint folder."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``trackscope`` importable in Python workers (once per application).

    Python-side stages (pandas UDFs) unpickle kernels by module name. If the
    package is not installed on the executors, a zip of it is added with
    ``addPyFile``, which Spark distributes to every executor.
    """
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="trackscope-pkg-")
    archive = os.path.join(out_dir, "trackscope.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, names in os.walk(pkg_dir):
            for name in names:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster configures (``spark.checkpoint.dir``).

    On a local master without one, a fresh folder is created; on a cluster a
    missing setting is an error, since executors cannot share a local folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="trackscope-ckpt-"))
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")


def materialize(df: DataFrame, name: str = "table") -> DataFrame:
    """Write ``df`` once as Parquet under the shared checkpoint folder and read it back.

    For a table that several branches of one plan read: it is computed once
    instead of once per branch, each branch reads only the columns it needs,
    and the lineage is cut, so a lost executor re-reads the written files
    rather than replaying the work before them. (An eager ``checkpoint``
    would compute the table twice: once to count it, once to save it.)
    """
    spark = df.sparkSession
    path = os.path.join(checkpoint_dir(spark), f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return spark.read.parquet(path)
