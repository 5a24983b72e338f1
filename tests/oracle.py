"""Compare Spark results with DuckDB statements over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = (
    "catalog_tracks",
    "track_payloads",
    "track_details",
    "audio_features",
    "fallback_features",
    "artist_payloads",
    "landed_files",
)


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(base_dir, t + '.parquet')}')")
    return con


def same_value(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, float) and math.isnan(a):
            return isinstance(b, float) and math.isnan(b)
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(same_value(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_rows, duck_rows, columns, key=None, rel=1e-9, abs_tol=1e-9):
    """Rows equal as bags (sorted by ``key`` or all columns), doubles within tolerance."""
    def norm(r):
        return tuple(r)

    def sort_key(r):
        idx = [columns.index(k) for k in (key or columns)]
        return tuple((r[i] is None, str(type(r[i])), r[i] if r[i] is not None else 0) for i in idx)

    a = sorted((norm(r) for r in spark_rows), key=sort_key)
    b = sorted((norm(r) for r in duck_rows), key=sort_key)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} duckdb {len(b)}"
    for ra, rb in zip(a, b):
        for c, x, y in zip(columns, ra, rb):
            assert same_value(x, y, rel, abs_tol), f"column {c}: spark {x!r} duckdb {y!r} in {ra} vs {rb}"
