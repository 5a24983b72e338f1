"""Payload operators on small made-up search results, detail records and artist records."""

import datetime as dt

from trackscope.operators import payloads as ops

TRACK = (
    "seq bigint, search_year int, fetched_at timestamp, id string, name string, popularity bigint, duration_ms bigint, "
    "explicit boolean, artists array<struct<id: string, name: string>>, album struct<release_date: string, name: string>"
)
DETAIL = (
    "seq bigint, fetched_at timestamp, id string, name string, popularity bigint, duration_ms bigint, explicit boolean, "
    "artists array<struct<id: string, name: string>>, album struct<release_date: string, name: string>"
)
T0 = dt.datetime(2025, 1, 1)


def t(days):
    return T0 + dt.timedelta(days=days)


def payloads(spark):
    rows = [
        (1, 2021, t(1), "x", "X first", 10, 100, True, [("a1", "A"), ("a2", None)], ("2021-01-02", "al")),
        (2, 2021, t(2), "y", "Y", None, 200, None, [("a1", "A again")], ("2020", "al")),
        (3, 2021, t(3), "x", "X last", 20, 300, False, [], None),
        (4, 2021, t(4), "", "empty id", 5, 1, False, [("", "nobody")], ("2021", "al")),
        (5, 2022, t(5), "x", "X 2022", 30, 400, False, [("a3", "C")], ("2022-05", "al")),
        (6, 2021, t(6), None, "null id", 1, 1, False, [], ("2021", "al")),
        (7, 2022, t(7), "z", "Z", 30, 500, True, [("a3", "C")], ("2022-02-02", "al")),
    ]
    return spark.createDataFrame(rows, TRACK)


def test_dedup_first_and_last(spark):
    first = {(r.search_year, r.id): r for r in ops.dedup_candidates_first(payloads(spark)).collect()}
    assert set(first) == {(2021, "x"), (2021, "y"), (2022, "x"), (2022, "z")}
    assert first[(2021, "x")].popularity == 10
    last = {(r.search_year, r.id): r for r in ops.dedup_candidates_last(payloads(spark)).collect()}
    assert (2021, "") in last and last[(2021, "x")].popularity == 20 and last[(2021, "x")].first_seq == 1


def test_filter_release_year(spark):
    kept = sorted(r.seq for r in ops.filter_release_year(payloads(spark)).collect())
    assert kept == [1, 4, 5, 6, 7]


def test_top_n_ties_by_arrival(spark):
    top = ops.top_n_per_year(payloads(spark), 1).collect()
    assert sorted((r.search_year, r.id) for r in top) == [(2021, "x"), (2022, "x")]


def test_fix_popularity_cases(spark):
    pay = spark.createDataFrame(
        [(1, 2021, t(1), "p", "n", 10, 1, False, [], None), (2, 2021, t(1), "q", "n", 10, 1, False, [], None),
         (3, 2021, t(1), "r", "n", None, 1, False, [], None)], TRACK)
    det = spark.createDataFrame(
        [(1, t(5), "p", "n", 50, 1, False, [], None), (2, t(6), "p", "n", None, 1, False, [], None),
         (3, t(5), "q", "n", None, 1, False, [], None)], DETAIL)
    got = {r.id: (r.popularity, r.fixed, r.resolved) for r in ops.fix_popularity(pay, det).collect()}
    assert got == {"p": (50, True, True), "q": (10, False, True), "r": (0, False, False)}
    assert ops.fixed_count(ops.fix_popularity(pay, det)).first()[0] == 1
    assert [r.id for r in ops.unresolved_ids(ops.fix_popularity(pay, det)).collect()] == ["r"]


def test_hydrate_replaces_whole_record(spark):
    cands = ops.dedup_candidates_last(payloads(spark), ops.RECORD_COLUMNS)
    det = spark.createDataFrame([(1, t(9), "y", "Y detail", 99, 222, False, [], None)], DETAIL)
    out = {(r.search_year, r.id): r for r in ops.hydrate_records(cands, det, 250).collect()}
    assert out[(2021, "y")].popularity == 99 and out[(2021, "y")].hydrated and out[(2021, "y")].rank == 1
    assert not out[(2022, "x")].hydrated


def test_artist_dimension_stub_and_fetched(spark):
    rec = spark.createDataFrame(
        [(1, t(1), "a1", "Old", 5, ["rock"], (10,)), (2, t(3), "a1", "New", None, None, None)],
        "seq bigint, fetched_at timestamp, id string, name string, popularity bigint, genres array<string>, followers struct<total: bigint>",
    )
    out = {r.id: r for r in ops.artist_dimension(payloads(spark), rec).collect()}
    assert set(out) == {"a1", "a2", "a3"}
    assert (out["a1"].name, out["a1"].popularity, out["a1"].genres, out["a1"].followers, out["a1"].fetched) == ("New", None, [], None, True)
    assert (out["a2"].name, out["a2"].popularity, out["a2"].followers, out["a2"].fetched) == (None, 0, 0, False)
    assert out["a3"].name == "C"


def test_enrich_fallback_time_signature(spark):
    tracks = spark.createDataFrame([("x",), ("y",)], "id string")
    fb = spark.createDataFrame(
        [(1, t(1), "https://p/track/x?a=1", *([0.1] * 2), 1, -5.0, 1, *([0.1] * 5), 120.0, None)],
        "seq bigint, fetched_at timestamp, href string, danceability double, energy double, key int, loudness double, mode int, "
        "speechiness double, acousticness double, instrumentalness double, liveness double, valence double, tempo double, time_signature int",
    )
    out = {r.id: r for r in ops.enrich_features(tracks, ops.id_from_href(fb), "fallback").collect()}
    assert out["x"].matched and out["x"].time_signature == 4
    assert not out["y"].matched and out["y"].time_signature is None


def test_full_rank_matches_window_rank(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    # Many candidates share popularity 0 (a hot value) and null popularity ranks as 0.
    rows = [(2021 + i % 2, f"id{i}", i, [None, 0, 5, 5, 7][i % 5]) for i in range(400)]
    cands = spark.createDataFrame(rows, "search_year int, id string, first_seq bigint, popularity bigint").repartition(7)
    got = {(r.search_year, r.id): r.rank for r in ops.rank_by_popularity(cands).collect()}
    w = Window.partitionBy("search_year").orderBy(F.desc(F.coalesce("popularity", F.lit(0))), "first_seq")
    want = {(r.search_year, r.id): r.r for r in cands.withColumn("r", F.row_number().over(w)).collect()}
    assert got == want
