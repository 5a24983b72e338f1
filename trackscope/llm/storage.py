"""Files that Python code on the executors writes to and reads from shared storage."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession

from trackscope.session import checkpoint_dir


def open_store(path: str):
    """The pyarrow file system of a path or URI, and the path inside it."""
    from pyarrow import fs

    path = re.sub(r"^file:/+", "/", path)
    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new folder's path under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"
