"""Scalar expressions on small rows built here, odd values included."""

from pyspark.sql import functions as F

from trackscope.functions.dates import release_year, year_from_prefix
from trackscope.functions.text import id_from_href, join_names, normalize_list_string, parse_integral_year, parse_number, parse_numbers, to_list_literal
from trackscope.operators.cleaning import clip_ranges
from trackscope.operators.periods import add_period


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")


def test_normalize_list_string(spark):
    values = ["['A', 'B']", "[A, B]", '["It\'s"]', "'Solo'", "[]", "   ", None, "NA", "  ['X']  ", "['A'] feat. B", "['a\\'b']"]
    got = [r[0] for r in one_col(spark, values).orderBy("i").select(normalize_list_string("v")).collect()]
    assert got == ["A, B", "A, B", "It's", "Solo", "", "Unknown", "Unknown", "Unknown", "X", "A'] feat. B", "a'b"]


def test_parse_number(spark):
    values = [" 1.5 ", "1999.0", "1d", "NaN", "n/a", "", "-3", ".5", "1e3", "19xx", None, "?"]
    got = [r[0] for r in one_col(spark, values).orderBy("i").select(parse_number("v")).collect()]
    assert got == [1.5, 1999.0, None, None, None, None, -3.0, 0.5, 1000.0, None, None, None]


def test_numbers_of_a_row_are_read_as_each_of_them_alone(spark):
    # Odd texts made up for the test: a comma, a suffix and white space beside plain numbers.
    rows = [("1", "2.5"), ("1,5", "3"), ("1,", "2"), ("1d", "4"), (" 7 ", "-1e3"), (None, "5"), ("", "NaN"), ("0x1p3", ".5"), (None, None)]
    read = spark.createDataFrame(rows, "a string, b string").select(parse_numbers(["a", "b"]).alias("all"), parse_number("a").alias("a"), parse_number("b").alias("b"))
    got = read.collect()
    assert [tuple(r["all"]) for r in got] == [(r.a, r.b) for r in got]
    assert (got[0].a, got[1].a, got[3].a, got[4].a, got[7].a) == (1.0, None, None, 7.0, None)


def test_year_from_prefix(spark):
    got = [r[0] for r in one_col(spark, ["2021-03-05", "2021", "abcd", None, "202"]).orderBy("i").select(year_from_prefix("v")).collect()]
    assert got == [2021, 2021, 0, 0, 0]


def test_release_year(spark):
    got = [r[0] for r in one_col(spark, ["2021-03-05", "2019", "2020-07", "", None, "2021-02-30", "x"]).orderBy("i").select(release_year("v")).collect()]
    assert got == [2021, 2019, 2020, None, None, None, None]


def test_period_bucket(spark):
    df = add_period(spark.createDataFrame([(1984,), (1985,), (2025,)], "year int"))
    assert [tuple(r) for r in df.select("period_start", "period_label").collect()] == [
        (1980, "1980-1984"), (1985, "1985-1989"), (2025, "2025-2025")
    ]


def test_clip_keeps_null(spark):
    df = spark.createDataFrame([(1.2, 3.0), (None, -70.0), (0.5, -5.0)], "energy double, loudness double")
    got = [tuple(r) for r in clip_ranges(df, {"energy": (0.0, 1.0), "loudness": (-60.0, 0.0)}).collect()]
    assert got == [(1.0, 0.0), (None, -60.0), (0.5, -5.0)]


def test_join_names(spark):
    schema = "i int, a array<struct<id: string, name: string>>"
    rows = [(0, [("1", "Artist 1"), ("2", "Artist 2")]), (1, []), (2, [("3", None)]), (3, [("4", " padded ")])]
    got = [r[0] for r in spark.createDataFrame(rows, schema).orderBy("i").select(join_names("a")).collect()]
    assert got == ["Artist 1, Artist 2", "Unknown", "Unknown", " padded "]


def test_to_list_literal(spark):
    rows = [(0, ["a", "b"]), (1, []), (2, None), (3, ["It's"]), (4, ['say "hi"']), (5, [None])]
    got = [r[0] for r in spark.createDataFrame(rows, "i int, g array<string>").orderBy("i").select(to_list_literal("g")).collect()]
    assert got == ["['a', 'b']", "[]", "[]", '["It\'s"]', "['say \"hi\"']", "['']"]


def test_id_from_href(spark):
    values = ["https://x/track/ abc ?q=1", "https://x/track/def", "https://x/album/zzz", None, "https://x/track/?q", "a/track/b/track/c"]
    got = [r[0] for r in one_col(spark, values).orderBy("i").select(id_from_href(F.col("v"))).collect()]
    assert got == ["abc", "def", None, None, None, "b/track/c"]


def test_render_value_matches_python_repr(spark):
    from trackscope.operators.profile import render_value

    values = [0.0001, 0.000123, 1e-05, 1.5e-07, 0.5, 123.0, 1e7, 12345678.9, 1.23e16, -0.00042, 2e22, 0.001, 3600000.0, -5.0]
    got = [r[0] for r in one_col(spark, values, "double").orderBy("i").select(render_value(F.col("v"), "double")).collect()]
    assert got == [repr(v) for v in values]


def test_list_escapes(spark):
    values = [r"['a\nb', 'caf\u00e9']", r"""["it's \x41", 'say "hi"']""", r"['\'\'', 'c:\\']", r"['\d\'']"]
    got = [r[0] for r in one_col(spark, values).orderBy("i").select(normalize_list_string("v")).collect()]
    assert got == ["a\nb, café", 'it\'s A, say "hi"', "'', c:\\", "\\d'"]


def test_texts_of_number_signs_are_read_only_if_they_are_numbers(spark):
    values = ["1e3", "+.5", "-7.", "1e", "-", ".", "1-2", "1e-2e", "12d", "0x1p3", " 4 ", "99999999999", None]
    rows = one_col(spark, values).orderBy("i").select(parse_number("v").alias("number"), parse_integral_year("v").alias("year")).collect()
    none = [None] * 4
    assert [r.number for r in rows] == [1000.0, 0.5, -7.0, *none, None, None, None, 4.0, 99999999999.0, None]
    assert [r.year for r in rows] == [1000, None, -7, *none, None, None, None, 4, None, None]


def test_a_list_of_one_plain_name_is_that_name(spark):
    values = ["['A']", "['A'] ", "['']", "['A\\'s']", "['A', 'B']", "['A' 'B']", "['A']\n", "['Ä 😀 ]']"]
    got = [r[0] for r in one_col(spark, values).orderBy("i").select(normalize_list_string("v")).collect()]
    assert got == ["A", "A", "", "A's", "A, B", "A' 'B", "A", "Ä 😀 ]"]
