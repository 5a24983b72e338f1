"""Recent tracks are chosen among all candidates; eras and normality keep their edge cases."""

import datetime as dt

import numpy as np
from pyspark.sql import Row

from trackscope.config import AUDIO_COLUMNS
from trackscope.functions.shapiro import shapiro_wilk
from trackscope.operators.hypothesis import era_summary
from trackscope.operators.payloads import hydrate_records
from trackscope.plans.payloads import build_recent


def test_every_candidate_is_hydrated_before_ranking(spark):
    n = 1000
    values = "name string, popularity bigint"
    rows = [(2022, f"t{i}", i, i, "track", None if i == 3 else 99 if i == n - 1 else 10) for i in range(n)]
    candidates = spark.createDataFrame(rows, f"search_year int, id string, first_seq bigint, seq bigint, {values}")
    details = spark.createDataFrame([], f"seq bigint, fetched_at timestamp, id string, {values}")
    ranked = hydrate_records(candidates, details, None, ("name", "popularity"))
    assert ranked.count() == n
    assert [r.id for r in ranked.where("rank = 1").collect()] == [f"t{n - 1}"]


def test_change_from_a_zero_mean_is_null(spark):
    moments = spark.createDataFrame(
        [Row(feature="energy", mean_pre=0.0, mean_post=1.0, median_pre=0.0, median_post=1.0, vp_pre=1.0, vp_post=1.0)]
    )
    assert era_summary(moments).first().mean_change_pct is None


def test_clearly_skewed_values_have_a_small_positive_p():
    values = np.random.default_rng(1).gamma(8.0, size=5000)
    _, p = shapiro_wilk(values)
    assert 0 < p < 1e-10


RECORD = "name string, popularity long, duration_ms long, explicit boolean, artists array<struct<id: string, name: string>>, album struct<release_date: string, name: string>"


def write_records(spark, folder, providers=("audio_features", "fallback_features")):
    """Made-up landed tables: three tracks that are equally popular once hydrated, and one that keeps its own record."""
    album = ("2022-01-01", "x")
    search = [(1, "first", 10), (2, "second", 10), (3, "known", 40), (4, "none", None)]
    rows = [(seq, 2022, i, i, p, 1, None, [], album) for seq, i, p in search]
    spark.createDataFrame(rows, f"seq long, search_year int, id string, {RECORD}").write.parquet(f"{folder}/track_payloads.parquet")
    details = [(seq, dt.datetime(2025, 1, 1), i, i, 50, 1, None, [], album) for seq, i, _ in search if i != "first"]
    details.append((9, dt.datetime(2025, 1, 2), "first", "first", 50, 1, None, [], album))
    spark.createDataFrame(details, f"seq long, fetched_at timestamp, id string, {RECORD}").write.parquet(f"{folder}/track_details.parquet")
    values = ", ".join(f"{c} {'int' if c in ('key', 'mode', 'time_signature') else 'double'}" for c in AUDIO_COLUMNS)
    for provider in providers:
        energy = 1.0 if provider == "audio_features" else 2.0
        own = [None if c == "time_signature" else int(energy) if c in ("key", "mode") else energy for c in AUDIO_COLUMNS]
        key = "second" if provider == "audio_features" else "https://x/track/second?a=b"
        schema = f"seq long, {'id' if provider == 'audio_features' else 'href'} string, {values}"
        spark.createDataFrame([(1, key, *own)], schema).write.parquet(f"{folder}/{provider}.parquet")


def test_ties_go_to_the_popularity_before_hydration(spark, tmp_path):
    write_records(spark, tmp_path)
    rows = build_recent(spark, str(tmp_path)).orderBy("rank").collect()
    assert [(r.id, r.popularity) for r in rows] == [("known", 50), ("first", 50), ("second", 50), ("none", 50)]
    assert [r.energy for r in rows] == [None, None, 1.0, None] and rows[2].time_signature is None
    assert [r.id for r in build_recent(spark, str(tmp_path), top_n=2).orderBy("rank").collect()] == ["known", "first"]


def test_fallback_provider_where_the_primary_table_is_missing(spark, tmp_path):
    write_records(spark, tmp_path, providers=("fallback_features",))
    found = {r.id: (r.energy, r.time_signature) for r in build_recent(spark, str(tmp_path)).collect()}
    assert found == {"second": (2.0, 4), "first": (None, None), "known": (None, None), "none": (None, None)}
