"""The cleaning chain on other layouts: history with recent tracks, exports without a year, and the audit of its values."""

import os

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same_rows, duck
from trackscope.config import CANONICAL_COLUMNS, FEATURES
from trackscope.operators import cleaning
from trackscope.plans import payloads
from trackscope.plans import sql as plan_sql
from trackscope.plans.cleaning import cleaning_audit, dropped_lines
from trackscope.plans.tables import catalog, clean, history


def test_unified_table_equals_the_clean_statement_over_the_stack(spark, odd_dir, tmp_path):
    """The statement of the clean table, run over the written stack as if that were one export."""
    found = payloads.unified_study_table(spark, odd_dir, output_dir=str(tmp_path))
    assert {r.source for r in found.select("source").distinct().collect()} == {"history", "recent"}
    con = duck(odd_dir)
    con.execute(f"CREATE TABLE stack AS SELECT row_number() OVER (ORDER BY place) AS line_no, * FROM read_parquet('{tmp_path}/merged_tracks/*.parquet')")
    texts = ", ".join(f"CAST({c} AS VARCHAR) AS {c}" for c in CANONICAL_COLUMNS)
    con.execute("DROP VIEW catalog_tracks")
    con.execute(f"CREATE TABLE catalog_tracks AS SELECT line_no, source || ':' || source_row AS id, {texts} FROM stack")
    columns = ["id", *CANONICAL_COLUMNS]
    want = con.execute(f"SELECT {', '.join(columns)} FROM ({plan_sql.read_sql('clean_tracks')})").fetchall()
    got = found.select(F.concat_ws(":", "source", "source_row").alias("id"), *CANONICAL_COLUMNS).collect()
    assert_same_rows(got, want, columns, key=["id"])
    summary = spark.read.parquet(str(tmp_path / "study_table_summary"))
    assert summary.where("column = 'year'").first()["rows"] == len(got)


def test_unified_table_without_recent_tracks_is_the_clean_history(spark, odd_dir, tmp_path):
    os.symlink(os.path.join(odd_dir, "catalog_tracks.parquet"), tmp_path / "catalog_tracks.parquet")
    found = payloads.unified_study_table(spark, str(tmp_path))
    expected = cleaning.clean_tracks(history(spark, odd_dir), keep=("line_no",))
    assert found.select(*CANONICAL_COLUMNS).exceptAll(expected.select(*CANONICAL_COLUMNS)).count() == 0
    assert found.count() == expected.count()


def test_export_without_year_and_artists(spark):
    same = {c: "0.5" for c in (*FEATURES, "duration_ms", "popularity")}
    dates = ["2001-02-03", "1999", "2001-02-03", "NA", None, "1979-12-31", "2001-13-01", "2020-05"]
    rows = [{"line_no": i, "id": "a", "name": "n", "release_date": d, **same} for i, d in enumerate(dates)]
    raw = spark.createDataFrame([*rows, rows[0]], "line_no long, id string, name string, release_date string, " + ", ".join(f"{c} string" for c in same))
    found = cleaning.clean_tracks(raw).collect()
    assert sorted((r.line_no, r.year, r.artists) for r in found) == [(0, 2001, "Unknown"), (1, 1999, "Unknown"), (2, 2001, "Unknown"), (7, 2020, "Unknown")]
    with pytest.raises(ValueError, match="neither"):
        cleaning.clean_tracks(raw.drop("release_date"))


def test_audit_lists_exactly_the_changed_values(spark, odd_dir):
    columns = [*FEATURES, "duration_ms", "popularity"]
    numbers = {r.line_no: r for r in cleaning.coerce_numeric(catalog(spark, odd_dir)).collect()}
    texts = {r.line_no: r for r in catalog(spark, odd_dir).collect()}
    expected = set()
    for row in clean(spark, odd_dir).collect():
        for c in columns:
            delivered, value = numbers[row.line_no][c], row[c]
            if value is not None and delivered != value:
                bounded = "replaced" if c in ("tempo", "duration_ms") else "clipped"
                expected.add((row.line_no, c, texts[row.line_no][c], value, "imputed" if delivered is None else bounded))
    found = [tuple(r) for r in cleaning_audit(spark, odd_dir).collect()]
    assert len(found) == len(expected) and set(found) == expected
    assert {r[4] for r in found} == {"imputed", "clipped", "replaced"}


def test_every_line_is_clean_or_dropped_for_a_reason(spark, odd_dir):
    dropped = dropped_lines(spark, odd_dir).collect()
    kept = {r.line_no for r in clean(spark, odd_dir).select("line_no").collect()}
    lines = {r.line_no: r for r in history_of_all_years(spark, odd_dir)}
    assert sorted([r.line_no for r in dropped] + list(kept)) == sorted(lines)
    assert {r.reason for r in dropped} == {"year", "duplicate", "incomplete"}
    for r in dropped:
        line = lines[r.line_no]
        if r.reason == "duplicate":
            same = [i for i, o in lines.items() if (o.artists, o.name, o.year) == (line.artists, line.name, line.year)]
            assert r.kept_line_no == min(same) < r.line_no
        else:
            assert r.kept_line_no is None
            assert (line.year is None or not 1980 <= line.year <= 2025) == (r.reason == "year")


def history_of_all_years(spark, folder):
    """All lines with their delivered artists and name and the year as a number, by another way than the job's."""
    raw = cleaning.coerce_numeric(catalog(spark, folder), columns=("year",), keep=("line_no",)).dropDuplicates(["line_no"])
    texts = catalog(spark, folder).select("line_no", cleaning.null_if_missing("artists").alias("artists"), cleaning.null_if_missing("name").alias("name"))
    whole = F.when(F.col("year") == F.floor("year"), F.col("year")).alias("year")
    return raw.select("line_no", whole).join(texts.dropDuplicates(["line_no"]), "line_no").collect()
