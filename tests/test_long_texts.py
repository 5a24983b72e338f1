"""Very long and very large values in text columns are read, not fatal."""

from pyspark.sql import functions as F

from trackscope.config import CANONICAL_COLUMNS
from trackscope.functions.text import normalize_list_string, parse_integral_year, parse_list_literal
from trackscope.operators.cleaning import clean_tracks, prepare_history


def test_years_beyond_an_integer_are_null(spark):
    years = ["3000000000", "1e12", "-1e300", "1e400", " 1999.0 ", "1999.5"]
    rows = spark.createDataFrame(list(enumerate(years)), "i int, v string").orderBy("i")
    assert [r[0] for r in rows.select(parse_integral_year("v")).collect()] == [None, None, None, None, 1999, None]


def test_long_list_literals(spark):
    word = "a" * 100_000
    values = {
        f"['{word}']": [word],
        f'["{word}", \'b\']': [word, "b"],
        "[" + ", ".join(["'ab'"] * 20_000) + "]": ["ab"] * 20_000,
        "['" + r"\'" * 20_000 + "']": ["'" * 20_000],
        "['" + r"\\" * 20_000 + "']": ["\\" * 20_000],
        f"['{word}": None,
        "[" + "'ab'" * 20_000 + "]": None,
        "['a', ]": ["a"],
        "['a',, 'b']": None,
    }
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string").orderBy("i")
    found = rows.select(parse_list_literal("v"), normalize_list_string("v")).collect()
    assert [r[0] for r in found] == list(values.values())
    assert found[0][1] == word


def test_cleaning_survives_odd_texts_in_every_column(spark):
    odd = ["3000000000", "1e999", "x" * 200_000, "[" * 50_000, "['" + "a" * 50_000, "9" * 5_000, "\0", " " * 50_000]
    columns = [c for c in CANONICAL_COLUMNS if c != "year"]
    rows = [(i, "id", "2000", *[value] * len(columns)) for i, value in enumerate(odd)] + [(99, "id", odd[0], *["1"] * len(columns))]
    raw = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in ("line_no", "id", "year", *columns)))
    raw = raw.withColumn("line_no", F.col("line_no").cast("long"))
    assert sorted(r.line_no for r in clean_tracks(raw).collect()) == list(range(len(odd)))
    assert prepare_history(raw).count() == len(odd)
