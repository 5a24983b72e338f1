"""Single cleaning, source and selection steps on small rows built here,
checked against hand-worked or brute-force answers."""

import os
import statistics

import pytest
from pyspark.sql import functions as F

from trackscope.ml import clustering as cl
from trackscope.operators import cleaning
from trackscope.operators.payloads import union_batches
from trackscope.plans import payloads as payload_jobs
from trackscope.plans import statistics as stat_jobs
from trackscope.sources import files


def test_conform_schema_adds_orders_and_keeps_extras(spark):
    df = spark.createDataFrame([("b", 1, "x"), (None, None, "y")], "name string, year bigint, extra string")
    schema = [("artists", "string"), ("name", "string"), ("year", "int"), ("tempo", "double")]
    kept = cleaning.conform_schema(df, schema, keep_extra=True)
    assert kept.columns == ["artists", "name", "year", "tempo", "extra"]
    assert dict(kept.dtypes)["year"] == "int" and dict(kept.dtypes)["tempo"] == "double"
    assert sorted(kept.collect(), key=lambda r: r.extra) == [(None, "b", 1, None, "x"), (None, None, None, None, "y")]
    assert cleaning.conform_schema(df, schema).columns == ["artists", "name", "year", "tempo"]


def test_fill_trim_text(spark):
    # Text values with odd white space, made up for the test.
    df = spark.createDataFrame([(1, "  a ", None), (2, None, "\tb ")], "line_no int, artists string, name string")
    got = sorted(cleaning.fill_trim_text(df, ["artists", "name"]).collect())
    assert got == [(1, "a", "Unknown"), (2, "Unknown", "b")]
    untrimmed = sorted(cleaning.fill_trim_text(df, ["name"], strip=False).collect())
    assert [r.name for r in untrimmed] == ["Unknown", "\tb "]


def test_replace_out_of_range_uses_median_with_outliers(spark):
    rows = [(1, 2000, 10.0), (2, 2000, 300.0), (3, 2000, 100.0), (4, 2000, None), (5, 2022, 500.0), (6, 2001, 20.0)]
    df = spark.createDataFrame(rows, "line_no int, year int, tempo double")
    out = {r.line_no: r.tempo for r in cleaning.replace_out_of_range(df, {"tempo": (30.0, 250.0)}, F.col("year") < 2021).collect()}
    historical = [10.0, 300.0, 100.0, 20.0]
    med = statistics.median(historical)
    assert out == {1: med, 2: med, 3: 100.0, 4: None, 5: 500.0, 6: med}


def test_impute_scoped_median_only_in_scope(spark):
    rows = [(1, 2000, 1.0), (2, 2001, None), (3, 2001, 3.0), (4, 2023, None), (5, 2023, 9.0)]
    df = spark.createDataFrame(rows, "line_no int, year int, energy double")
    out = {r.line_no: r.energy for r in cleaning.impute_scoped_median(df, ["energy"], F.col("year") < 2021).collect()}
    assert out == {1: 1.0, 2: 2.0, 3: 3.0, 4: None, 5: 9.0}


def test_drop_incomplete(spark):
    df = spark.createDataFrame([(1, 1.0, 2.0), (2, None, 2.0), (3, 1.0, None)], "line_no int, a double, b double")
    assert [r.line_no for r in cleaning.drop_incomplete(df, ["a"]).collect()] == [1, 3]


def test_union_batches(spark):
    a = spark.createDataFrame([(1, "x"), (1, "x")], "k int, v string")
    b = spark.createDataFrame([("y", 2)], "v string, k int")
    assert sorted(union_batches([a, b]).collect()) == [(1, "x"), (1, "x"), (2, "y")]
    empty = union_batches([], like=a)
    assert empty.columns == ["k", "v"] and empty.count() == 0
    with pytest.raises(ValueError):
        union_batches([])


def brute_row_split(rows, train_frac=0.6, val_frac=0.2):
    ordered = sorted(rows, key=lambda r: (r[1], r[0]))
    m = len(ordered)
    a = max(1, round(train_frac * m))
    b = max(a + 1, round((train_frac + val_frac) * m))
    out = {}
    for pos, (key, _) in enumerate(ordered):
        out.setdefault(key, "train" if pos < a else "validation" if pos < b else "test")
    return out


def test_select_k_skips_null_and_breaks_ties_by_inertia(spark):
    scores = spark.createDataFrame(
        [(2, 50.0, 0.3), (3, 40.0, 0.3), (4, 10.0, None), (5, 5.0, 0.1)], "k int, inertia double, silhouette double"
    )
    assert [tuple(r) for r in cl.select_k(scores).collect()] == [(3, 40.0, 0.3)]


def test_optional_source_missing_and_present(spark, tiny_dir, tmp_path):
    hist = spark.createDataFrame([("a", 1)], "artists string, year int")
    missing = files.optional_source(spark, str(tmp_path / "absent"), hist)
    assert missing.columns == ["artists", "year"] and missing.count() == 0
    present = payload_jobs.optional_source(spark, tiny_dir)
    assert present.count() == spark.read.parquet(os.path.join(tiny_dir, "track_payloads.parquet")).count()
    assert present.columns[:4] == ["artists", "name", "duration_ms", "year"]
    gone = payload_jobs.optional_source(spark, tiny_dir, name="no_such_table")
    assert gone.count() == 0 and gone.columns == present.columns


def test_csv_sink_round_trip(spark, tiny_dir, tmp_path):
    back = stat_jobs.csv_sink(spark, tiny_dir, str(tmp_path))
    direct = {(r.feature_1, r.feature_2): r.correlation for r in stat_jobs.pearson_matrix(spark, tiny_dir).collect()}
    rows = back.collect()
    assert back.columns[0] == "feature" and len(rows) == 9
    for r in rows:
        for f, v in r.asDict().items():
            if f != "feature":
                assert v == pytest.approx(direct[(r.feature, f)], abs=1e-12)


def test_table_summary_on_empty_and_small_tables(spark):
    from trackscope.operators.profile import table_summary

    df = spark.createDataFrame([("a", 1.0), (None, 3.0), ("c", None)], "name string, energy double")
    got = [tuple(r) for r in table_summary(df, numeric=("energy",)).collect()]
    assert got[0] == ("name", 3, 1, None, None, None)
    assert got[1][:5] == ("energy", 3, 1, 2.0, 2.0) and got[1][5] == pytest.approx(2 ** 0.5)
    empty = [tuple(r) for r in table_summary(df.limit(0), numeric=("energy",)).collect()]
    assert empty == [("name", 0, 0, None, None, None), ("energy", 0, 0, None, None, None)]


def test_modal_group_size_ties_and_empty(spark):
    from trackscope.operators.sampling import modal_group_size

    df = spark.createDataFrame([(y,) for y, n in ((1, 2), (2, 2), (3, 5), (4, 5)) for _ in range(n)], "year int")
    assert modal_group_size(df).first()[0] == 2
    assert modal_group_size(df.limit(0)).first()[0] == 2000
