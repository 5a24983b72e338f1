"""Statistics against known answers and brute-force NumPy versions."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from trackscope.functions.stats import f_upper_p, t_two_sided_p
from trackscope.operators import correlation, hypothesis
from trackscope.operators.ranks import average_ranks, value_counts

PRE = [1, 2, 2, 4, 7]
POST = [2, 5, 6, 9]


@pytest.fixture(scope="module")
def eras(spark):
    rows = [(i, 2000, float(v)) for i, v in enumerate(PRE)] + [(10 + i, 2015, float(v)) for i, v in enumerate(POST)]
    return spark.createDataFrame(rows, "line_no bigint, year int, energy double")


def test_era_summary(eras):
    r = hypothesis.era_summary(hypothesis.era_moments(eras, ["energy"])).first()
    assert r.pre_mean == pytest.approx(3.2) and r.post_mean == pytest.approx(5.5)
    assert r.pre_median == 2 and r.post_median == 5.5
    assert r.pre_std == pytest.approx(2.1354156504) and r.post_std == pytest.approx(2.5)
    assert r.mean_change_pct == pytest.approx(71.875)


def test_t_test(eras):
    r = hypothesis.t_test(hypothesis.era_moments(eras, ["energy"])).first()
    assert r.t_statistic == pytest.approx(-1.3120689281, rel=1e-9)
    assert r.p_value == pytest.approx(0.2308834324, rel=1e-8)


def test_mann_whitney(eras):
    r = hypothesis.mann_whitney(eras, ["energy"]).first()
    assert r.u_statistic == 5
    assert r.p_value == pytest.approx(0.2622393495, rel=1e-8)


def test_cohens_d(eras):
    r = hypothesis.cohens_d(hypothesis.era_moments(eras, ["energy"])).first()
    assert r.cohens_d == pytest.approx(-1.0005405406, rel=1e-9) and r.effect_size == "Large"


def test_levene(eras):
    r = hypothesis.era_levene(eras, ["energy"]).first()
    assert r.levene_statistic == pytest.approx(0.0949957591, rel=1e-8)
    assert r.p_value == pytest.approx(0.7668890380, rel=1e-8)


def test_constant_groups_give_zero_d(spark):
    df = spark.createDataFrame([(i, 2000 if i < 3 else 2015, 1.0) for i in range(6)], "line_no bigint, year int, energy double")
    r = hypothesis.cohens_d(hypothesis.era_moments(df, ["energy"])).first()
    assert r.cohens_d == 0 and r.effect_size == "Negligible"


def test_published_p_values(spark):
    df = spark.range(1).select(
        t_two_sided_p(F.lit(19.400525356557754), F.lit(331594.0)).alias("t1"),
        t_two_sided_p(F.lit(13.744982677071892), F.lit(331594.0)).alias("t2"),
        f_upper_p(F.lit(23.954003848381248), F.lit(9.0), F.lit(331586.0)).alias("f"),
    ).first()
    assert df.t1 == pytest.approx(8.503811382337473e-84, rel=1e-8)
    assert df.t2 == pytest.approx(5.609032141682345e-43, rel=1e-8)
    assert df.f == pytest.approx(1.8321165954316943e-41, rel=1e-8)


def _avg_ranks(v):
    order = np.argsort(v, kind="mergesort")
    ranks = np.empty(len(v))
    sv = np.asarray(v)[order]
    i = 0
    while i < len(v):
        j = i
        while j + 1 < len(v) and sv[j + 1] == sv[i]:
            j += 1
        ranks[order[i : j + 1]] = (i + j) / 2.0 + 1
        i = j + 1
    return ranks


def test_average_ranks_brute_force(spark):
    rng = np.random.default_rng(7)
    vals = rng.integers(0, 40, size=500).astype(float)
    df = spark.createDataFrame([("g", float(v)) for v in vals], "g string, value double").repartition(5)
    ranked = {r.value: r.rank for r in average_ranks(value_counts(df, ["g"]), ["g"], buckets=7).collect()}
    want = _avg_ranks(vals)
    assert all(math.isclose(ranked[v], w) for v, w in zip(vals, want))


def test_spearman_brute_force(spark):
    rng = np.random.default_rng(3)
    a = rng.integers(0, 10, 300).astype(float)
    b = a + rng.normal(0, 3, 300).round(1)
    c = np.full(300, 2.0)
    rows = [(i, float(x), float(y), float(z)) for i, (x, y, z) in enumerate(zip(a, b, c))]
    df = spark.createDataFrame(rows, "line_no bigint, a double, b double, c double")
    got = {(r.feature_1, r.feature_2): r.correlation for r in correlation.spearman_matrix(df, ["a", "b", "c"]).collect()}
    want = np.corrcoef(_avg_ranks(a), _avg_ranks(b))[0, 1]
    assert got[("a", "b")] == pytest.approx(want, rel=1e-9)
    assert got[("a", "a")] == 1.0 and got[("a", "c")] is None and got[("c", "c")] is None


def test_pairwise_pearson_deletion(spark):
    rows = [(1.0, 2.0, None), (2.0, 4.1, 1.0), (3.0, 6.3, 2.0), (None, 1.0, 3.0), (5.0, 9.0, 5.0)]
    df = spark.createDataFrame(rows, "x double, y double, z double")
    got = {(r.feature_1, r.feature_2): r.correlation for r in correlation.pairwise_pearson(df, ["x", "y", "z"]).collect()}
    x, y = np.array([1, 2, 3, 5.0]), np.array([2, 4.1, 6.3, 9.0])
    assert got[("x", "y")] == pytest.approx(np.corrcoef(x, y)[0, 1])
    assert got[("x", "z")] == pytest.approx(np.corrcoef([2, 3, 5.0], [1, 2, 5.0])[0, 1])


def test_levene_keeps_a_constant_feature(spark):
    rows = [(i, 2000 if i < 3 else 2015, 1.0, None) for i in range(6)]
    df = spark.createDataFrame(rows, "line_no bigint, year int, energy double, tempo double")
    got = hypothesis.era_levene(df, ["energy", "tempo"]).collect()
    assert [(r.feature, r.levene_statistic) for r in got] == [("energy", None)]


def test_scoped_pearson_equals_the_full_table(spark):
    rng = np.random.default_rng(5)
    rows = [(i, 2000 + i % 10, float(a), float(a + b)) for i, (a, b) in enumerate(rng.normal(size=(200, 2)))]
    df = spark.createDataFrame(rows, "line_no bigint, year int, a double, b double")
    got = {r.scope: r.pearson for r in correlation.scoped_pearson(df, ["a", "b"]).where("feature_1 = 'a' and feature_2 = 'b'").collect()}
    full = correlation.scoped_correlations(df, ["a", "b"]).where("feature_1 = 'a' and feature_2 = 'b'").collect()
    assert got == {r.scope: r.pearson for r in full} and set(got) == {"global", "2000-2004", "2005-2009"}
    for scope, first, last in (("global", 2000, 2009), ("2000-2004", 2000, 2004), ("2005-2009", 2005, 2009)):
        a, b = np.array([(r[2], r[3]) for r in rows if first <= r[1] <= last]).T
        assert got[scope] == pytest.approx(np.corrcoef(a, b)[0, 1])


def test_monotone_trend(spark):
    import math

    from trackscope.operators.trend import monotone_trend

    means = {"example": [1.0, 2.0, 2.0, 4.0], "flat": [3.0] * 5, "falls": [9.0 - i for i in range(12)], "one": [1.0, None], "none": [None]}
    rows = [(1990 + i, f, m) for f, values in means.items() for i, m in enumerate(values)]
    found = {r.feature: r for r in monotone_trend(spark.createDataFrame(rows, "year int, feature string, mean double")).collect()}
    example = found["example"]
    assert (example.years, example.s, example.slope, example.trend_direction) == (4, 5, 1.0, "none")
    assert round(example.z, 4) == 1.4446 and round(example.p_value, 4) == 0.1486
    assert (found["flat"].s, found["flat"].z, found["flat"].p_value, found["flat"].slope) == (0, 0.0, 1.0, 0.0)
    z = -65 / math.sqrt(12 * 11 * 29 / 18)
    assert math.isclose(found["falls"].z, z) and math.isclose(found["falls"].p_value, math.erfc(-z / math.sqrt(2)))
    assert (found["falls"].slope, found["falls"].trend_direction) == (-1.0, "decreasing")
    assert [tuple(found[f])[1:] for f in ("one", "none")] == [(1, 0, None, None, None, "none"), (0, 0, None, None, None, "none")]


@pytest.mark.parametrize("most_sent", [10**6, 0])
def test_ranks_of_a_column_that_is_half_zeros(spark, monkeypatch, most_sent):
    from trackscope.operators import ranks

    monkeypatch.setattr(ranks, "MOST_SENT", most_sent)
    monkeypatch.setattr(ranks, "FREQUENT", 0.1)
    rows = [(i, "ab"[i % 2], 0.0 if i % 4 < 2 else float(i % 50), float(-i)) for i in range(400)]
    found = ranks.rank_columns(spark.createDataFrame(rows, "line_no long, scope string, x double, y double"), ["scope"], "line_no", ["x", "y"])
    got = {r.line_no: (r.x, r.y) for r in found.collect()}
    for line, scope, *values in rows:
        for k, value in enumerate(values):
            own = [r[2 + k] for r in rows if r[1] == scope]
            assert got[line][k] == sum(v < value for v in own) + (own.count(value) + 1) / 2


def test_features_with_many_values_are_ranked_without_parting_the_rows(spark, monkeypatch):
    from trackscope.operators import ranks

    monkeypatch.setattr(ranks, "MOST_SENT", 10)
    # Two rows have each key, so that rows put together again by their key would be lost.
    rows = spark.createDataFrame([(i // 2, "a", float(i % 4), float(i)) for i in range(40)], "line_no long, scope string, few double, many double")
    found = ranks.rank_columns(rows, ["scope"], "line_no", ["many", "few"]).collect()
    assert sorted((r.many, r.line_no, r.few) for r in found) == [(i + 1.0, i // 2, 10.0 * (i % 4) + 5.5) for i in range(40)]


def test_correlations_need_one_covariance_a_feature_not_one_a_pair(spark):
    rows = spark.createDataFrame([("a", 1.0, 2.0, 4.0, 7.0), ("a", 2.0, 4.0, 3.0, 7.0), ("a", 3.0, 6.0, 2.0, 7.0)], "scope string, w double, x double, y double, z double")
    out = correlation.correlation_long(rows, ["w", "x", "y", "z"], ["scope"])
    assert out._jdf.queryExecution().optimizedPlan().toString().count("covar_pop(") == 4
    got = {(r["feature_1"], r["feature_2"]): r["correlation"] for r in out.collect()}
    assert len(got) == 16 and got["w", "x"] == pytest.approx(1.0) and got["y", "x"] == pytest.approx(-1.0)
    assert got["w", "w"] == 1.0 and got["z", "z"] is None and got["z", "w"] is None
