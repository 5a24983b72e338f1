import importlib.resources

import pytest

from tests.oracle import assert_same_rows, duck
from trackscope.operators.cleaning import dedup_keep_first
from trackscope.plans import cleaning


def clean_sql() -> str:
    return importlib.resources.files("trackscope.plans").joinpath("clean_tracks.sql").read_text()


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_clean_tracks_matches_sql(spark, which, request):
    base = request.getfixturevalue(which)
    df = cleaning.clean_tracks(spark, base)
    cols = df.columns
    got = [tuple(r) for r in df.collect()]
    want = duck(base).execute(f"SELECT {', '.join(cols)} FROM ({clean_sql()})").fetchall()
    assert_same_rows(got, want, cols, key=["line_no"])


def test_reading_the_clean_table_again_does_not_repeat_its_medians(spark, tiny_dir):
    plan = cleaning.clean_tracks(spark, tiny_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" not in plan and "Join" not in plan


def test_texts_of_the_clean_table_are_normalised_only_for_their_readers(spark, tiny_dir):
    def plan(*columns):
        return cleaning.clean_tracks(spark, tiny_dir).select(*columns)._jdf.queryExecution().optimizedPlan().toString()

    assert "regexp" in plan("artists", "name")
    assert "regexp" not in plan("year", "energy")


def test_dropping_duplicates_moves_each_key_once(spark):
    rows = spark.createDataFrame([(2, "a", 1.0), (1, "a", 2.0), (3, None, 3.0), (4, None, 4.0)], "line_no int, name string, energy double")
    kept = dedup_keep_first(rows, ["name"], "line_no")
    assert sorted(map(tuple, kept.collect())) == [(1, "a", 2.0), (3, None, 3.0)]
    assert "struct(line_no, line_no" in (plan := kept._jdf.queryExecution().optimizedPlan().toString())
    assert ", name, name" not in plan
