"""Values of single operators on one small table of made-up tracks, against NumPy and plain Python."""

import math
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from trackscope.config import AUDIO_COLUMNS, FEATURES
from trackscope.ml import clustering as cl
from trackscope.operators import artists, correlation, hypothesis, payloads, profile, sampling, trend

COLUMNS = ("line_no", "year", "artists", *FEATURES, "duration_ms", "popularity")


def made_up_tracks():
    rng = np.random.default_rng(21)
    rows = []
    for i in range(240):
        year = 1990 + i % 20
        base = rng.normal()
        values = [float(base * (k % 3) + rng.normal() + year / 10 * (k == 2)) for k in range(len(FEATURES))]
        values[4] = float(round(values[4]))
        rows.append((i, year, "AB"[i % 2], *values, 1000.0 * i, float(2 * values[0] - values[1] + 5)))
    return rows


@pytest.fixture(scope="module")
def rows():
    return made_up_tracks()


@pytest.fixture(scope="module")
def tracks(spark, rows):
    return spark.createDataFrame(rows, "line_no long, year int, artists string, " + ", ".join(f"{c} double" for c in COLUMNS[3:])).repartition(3).persist()


def column(rows, name, keep=lambda r: True):
    return np.array([r[COLUMNS.index(name)] for r in rows if keep(r)])


def test_linear_trend_and_band(tracks, rows):
    stats = profile.period_stats(tracks)
    fitted = {r.feature: r for r in trend.linear_trend(trend.period_means_long(stats)).collect()}
    band = {(r.feature, r.period_start): r for r in trend.trend_band(stats, trend.linear_trend(trend.period_means_long(stats))).collect()}
    periods = np.array([1990, 1995, 2000, 2005])
    for f in FEATURES:
        parts = [column(rows, f, lambda r: r[1] // 5 * 5 == p) for p in periods]
        means = [p.mean() for p in parts]
        slope, intercept = np.polyfit(periods, means, 1)
        r = np.corrcoef(periods, means)[0, 1]
        assert (fitted[f].slope, fitted[f].intercept, fitted[f].r_squared) == pytest.approx((slope, intercept, r * r), rel=1e-6)
        # With two degrees of freedom the t distribution has a closed form.
        t = abs(r) * math.sqrt(2 / (1 - r * r))
        assert fitted[f].p_value == pytest.approx(1 - t / math.sqrt(2 + t * t), rel=1e-6)
        for p, part in zip(periods, parts):
            got = band[f, p]
            std = part.std(ddof=1)
            assert (got.mean, got.lower, got.upper, got.fitted) == pytest.approx((part.mean(), part.mean() - std, part.mean() + std, intercept + slope * p))


def ranks(v):
    return np.array([(v < x).sum() + ((v == x).sum() + 1) / 2 for x in v])


def test_correlations_by_scope_with_their_tops_and_drift(tracks, rows):
    scoped = correlation.scoped_correlations(tracks).persist()
    found = {(r.scope, r.feature_1, r.feature_2): r for r in scoped.collect()}
    scopes = {"global": lambda r: True} | {f"{p}-{p + 4}": lambda r, p=p: r[1] // 5 * 5 == p for p in (1990, 1995, 2000, 2005)}
    assert {s for s, _, _ in found} == set(scopes)
    for scope, keep in scopes.items():
        for a, b in combinations(FEATURES, 2):
            x, y = column(rows, a, keep), column(rows, b, keep)
            got = found[scope, a, b]
            assert got.pearson == pytest.approx(np.corrcoef(x, y)[0, 1]) and got.spearman == pytest.approx(np.corrcoef(ranks(x), ranks(y))[0, 1])
    pairs = sorted((found["global", a, b].pearson, a, b) for a, b in combinations(FEATURES, 2))
    top = correlation.top_correlations(correlation.pearson_matrix(tracks), n=3).collect()
    assert {(r.kind, r["rank"], r.feature_1, r.feature_2) for r in top} == {
        *(("smallest", i + 1, a, b) for i, (_, a, b) in enumerate(pairs[:3])), *(("largest", i + 1, a, b) for i, (_, a, b) in enumerate(pairs[::-1][:3]))
    }
    tracked = {r.feature_pair: r for r in correlation.correlation_drift(scoped).collect()}
    by_period = {(r.feature_pair, r.scope): r.correlation for r in correlation.correlation_by_period(scoped).collect()}
    for pair, r in tracked.items():
        a, b = pair.split("-")
        first, last = found["1990-1994", a, b].pearson, found["2005-2009", a, b].pearson
        assert (r.first, r.last, r.change, r.flagged) == (pytest.approx(first), pytest.approx(last), pytest.approx(last - first), abs(last - first) > 0.2)
        assert by_period[pair, "global"] == pytest.approx(found["global", a, b].pearson)


def test_breaks_and_spread(tracks, rows):
    breaks = {(r.feature, r.cut_year): r for r in trend.era_breaks(tracks.withColumn("tempo", F.lit(3.3))).collect()}
    years = np.array([r[1] for r in rows])
    for f in ("energy", "loudness", FEATURES[2]):
        v = column(rows, f)
        shares = {}
        for cut in range(1991, 2010):
            one, other = v[years < cut], v[years >= cut]
            shares[cut] = len(one) * len(other) / len(v) * (one.mean() - other.mean()) ** 2 / ((v - v.mean()) ** 2).sum()
            got = breaks[f, cut]
            assert (got.before_mean, got.after_mean, got.explained) == pytest.approx((one.mean(), other.mean(), shares[cut]), abs=1e-12)
        assert [c for c in sorted(shares, key=lambda c: -shares[c])] == [c for c in sorted(shares, key=lambda c: breaks[f, c]["rank"])]
    assert {(breaks["tempo", c].explained, breaks["tempo", c]["rank"]) for c in range(1991, 2010)} == {(None, None)}

    x = np.stack([column(rows, f) for f in FEATURES], axis=1)
    x = x / x.std(axis=0)
    found = {r.period_start: r for r in profile.profile_spread(tracks).collect()}
    first = None
    for p in (1990, 1995, 2000, 2005):
        own = x[years // 5 * 5 == p]
        distance = np.sqrt(((own - own.mean(axis=0)) ** 2).sum(axis=1))
        first = first or distance.mean()
        got = found[p]
        assert (got.tracks, got.mean_distance, got.median_distance) == (60, pytest.approx(distance.mean()), pytest.approx(np.median(distance)))
        assert got.change_pct == pytest.approx((distance.mean() - first) / first * 100, abs=1e-9)


def test_density_grid(tracks, rows):
    found = [r for r in profile.density_grid(tracks, ["energy"], points=7).collect() if r.period_start == 1995]
    v = column(rows, "energy", lambda r: r[1] // 5 * 5 == 1995)
    h = v.std(ddof=1) * len(v) ** -0.2
    grid = np.linspace(v.min() - 2 * h, v.max() + 2 * h, 7)
    density = np.exp(-((grid[:, None] - v) ** 2) / (2 * h * h)).sum(axis=1) / (len(v) * h * math.sqrt(2 * math.pi))
    got = sorted((r.point, r.x, r.density) for r in found)
    assert np.allclose([g[1:] for g in got], np.stack([grid, density], axis=1))


def test_column_profile_top_values_and_preview(spark):
    table = spark.createDataFrame([(i, "ab"[i % 3 == 0], None, 1.0, [0.5, 10.0, 9.0][i % 3]) for i in range(7)], "line_no long, s string, empty string, one double, d double")
    found = {r.column: tuple(r)[1:] for r in profile.column_profile(table).collect()}
    assert found["s"] == (7, 7, 2, False, None, False) and found["empty"] == (7, 0, 0, False, None, False) and found["one"] == (7, 7, 1, True, "1.0", False)
    top = {(r.column, r["rank"]): (r.value, r["count"]) for r in profile.top_values(table, 2).collect()}
    assert top == {("line_no", 1): ("0", 1), ("line_no", 2): ("1", 1), ("s", 1): ("a", 4), ("s", 2): ("b", 3), ("d", 1): ("0.5", 3), ("d", 2): ("9.0", 2)}
    assert [r.line_no for r in profile.preview_rows(table.repartition(3), 3).collect()] == [0, 1, 2]


def test_samples_are_uniform_and_exact(tracks):
    picked = [r.line_no for r in sampling.sample_n(tracks, 50).collect()]
    assert len(set(picked)) == 50 and 60 < np.mean(picked) < 180
    assert sampling.sample_n(tracks, 1000, x="energy", y="tempo").count() == 240
    assert {r.few for r in sampling.sample_n(tracks.limit(20), 5).collect()} == {True}


def test_significant_findings_order(spark):
    rows = [("a", 0.01, -0.5), ("b", 0.2, 0.9), ("c", 0.01, 0.3), ("d", None, None), ("e", 0.04, 0.3)]
    found = hypothesis.significant_findings(spark.createDataFrame(rows, "feature string, u_pvalue double, cohens_d double")).collect()
    assert [(r.feature, r.significant, r.n_significant) for r in sorted(found, key=lambda r: r["rank"])] == [("c", True, 3), ("e", True, 3), ("a", True, 3), ("b", False, 3), ("d", False, 3)]


def test_projection_and_cluster_tables(tracks, rows):
    frame = cl.cluster_frame(tracks, None)
    x = np.stack([column(rows, f) for f in FEATURES], axis=1)
    x = (x - x.mean(axis=0)) / x.std(axis=0)
    axes = np.linalg.svd(x, full_matrices=False)[2][:2]
    got = np.array([(r.pc1, r.pc2) for r in cl.pca_projection(frame).orderBy("line_no").collect()])
    assert np.allclose(np.abs(got), np.abs(x @ axes.T), atol=1e-6)
    labelled = frame.withColumns({"cluster": (F.col("line_no") % 3).cast("int"), "decade_label": F.concat((F.floor(F.col("year") / 10) * 10).cast("string"), F.lit("s"))})
    means = {r.cluster: r for r in cl.profile(labelled).collect()}
    assert all(means[c].energy == pytest.approx(column(rows, "energy", lambda r: r[0] % 3 == c).mean()) and means[c].track_count == 80 for c in range(3))
    counts = Counter((f"{r[1] // 10 * 10}s", r[0] % 3) for r in rows)
    shares = {(r.decade_label, r.cluster): (r.track_count, r.share) for r in cl.share_by_decade(labelled).collect()}
    assert shares == {k: (n, pytest.approx(n / 120)) for k, n in counts.items()}


def search_results(spark):
    """Search results made up for the test: one track twice, gaps, and a null name."""
    schema = (
        "seq long, search_year int, fetched_at timestamp, id string, name string, popularity long, duration_ms long, explicit boolean, "
        "artists array<struct<id: string, name: string>>, album struct<release_date: string, name: string>"
    )
    two = [("i1", "It's"), ("i2", None)]
    rows = [
        (1, 2021, None, "a", "A", 5, 100, True, two, ("2021-05", "x")), (2, 2021, None, "b", None, None, None, None, [], None),
        (3, 2021, None, "a", "A2", 9, 101, False, [("i1", "N")], ("2021", "x")), (4, 2022, None, "c", "C", 7, 5, None, [("i3", "M")], (None, "x")),
    ]
    return spark.createDataFrame(rows, schema)


def test_flattened_and_enriched_search_results(spark):
    results = search_results(spark)
    flat = {r.seq: tuple(r)[1:] for r in payloads.flatten_tracks(results).collect()}
    assert flat[1] == ("a", "A", 5, 100, 1, "[\"It's\", '']", "['i1', 'i2']", "2021-05")
    assert flat[2] == ("b", None, 0, 0, 0, "[]", "[]", "")
    audio = spark.createDataFrame([(s, i, *[float(s)] * len(AUDIO_COLUMNS)) for s, i in ((1, "a"), (2, "a"), (3, "c"))], "seq long, id string, " + ", ".join(f"{c} double" for c in AUDIO_COLUMNS))
    top = {r.id: r for r in payloads.enrich_inner(results, audio, 1).collect()}
    assert {i: (r.artists, r.name, r.year, r.energy, r.popularity) for i, r in top.items()} == {"a": ("N", "A2", 2021, 2.0, 9.0), "c": ("M", "C", 2022, 3.0, 7.0)}
    left = spark.createDataFrame([("x", 2000, 1.5)], "name string, year int, energy double")
    both = payloads.union_aligned(left, payloads.flatten_tracks(results)).collect()
    assert Counter((r.source, r.name, r.year, r.energy) for r in both) == Counter(
        [("left", "x", 2000, 1.5), ("right", "A", 2021, None), ("right", None, 0, None), ("right", "A2", 2021, None), ("right", "C", 0, None)]
    )
