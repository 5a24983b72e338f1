"""Pearson and Spearman correlation matrices, globally and per period.

On complete rows all pairs of a scope come from one partially combined
aggregate for each feature, its covariances with all of them, mirrored into a
long (scope, feature_1, feature_2) table. With pairwise deletion the pairs are
groups, and ``regr_sxx``/``regr_syy``/``regr_sxy`` skip rows where either value
is null. A constant side gives null instead of a division error.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackscope.config import FEATURES, TRACKED_PAIRS
from trackscope.operators.periods import add_period
from trackscope.operators.ranks import rank_columns


def correlation_long(df: DataFrame, features: Sequence[str], scope: Sequence[str] = ()) -> DataFrame:
    """One row per scope and ordered feature pair with the Pearson correlation; the rows must be complete.

    A constant side gives null. Each feature's values are rows of their own
    beside all features, so that one short aggregate serves every pair: one
    for each pair side by side would be too much code for Spark to run fast.
    """
    scope = list(scope)
    numbers = [F.col(f).cast("double").alias(f"_{j}") for j, f in enumerate(features)]
    rows = df.select(*scope, *numbers).select("*", F.posexplode(F.array(*[f"_{j}" for j in range(len(features))])).alias("_row", "_value"))
    sums = rows.groupBy(*scope, "_row").agg(*[F.covar_pop("_value", f"_{j}").alias(f"_{j}") for j in range(len(features))])
    pairs = list(combinations(range(len(features)), 2))

    def covariance(i: int, j: int) -> Column:
        return F.max(F.when(F.col("_row") == i, F.col(f"_{j}")))

    aggs = [covariance(i, i).alias(f"var_{i}") for i in range(len(features))]
    aggs += [covariance(i, j).alias(f"sxy_{i}_{j}") for i, j in pairs]
    wide = sums.groupBy(*scope).agg(*aggs)
    structs = []
    for i, j in pairs:
        r = _ratio(F.col(f"sxy_{i}_{j}"), F.col(f"var_{i}") * F.col(f"var_{j}"))
        for a, b in ((features[i], features[j]), (features[j], features[i])):
            structs.append(F.struct(F.lit(a).alias("feature_1"), F.lit(b).alias("feature_2"), r.alias("correlation")))
    for i, a in enumerate(features):
        one = F.when(F.col(f"var_{i}") > 0, F.lit(1.0))
        structs.append(F.struct(F.lit(a).alias("feature_1"), F.lit(a).alias("feature_2"), one.alias("correlation")))
    return wide.select(*scope, F.explode(F.array(*structs)).alias("_u")).select(*scope, "_u.*")


def _ratio(covariance: Column, variances: Column) -> Column:
    """The correlation from a covariance and the product of both variances; null if one of them is 0."""
    return F.when(variances > 0, F.least(F.lit(1.0), F.greatest(F.lit(-1.0), covariance / F.sqrt(variances))))


def complete_rows(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    return df.dropna(subset=list(features))


def pearson_matrix(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Global Pearson matrix on rows complete in all features (listwise deletion)."""
    return correlation_long(complete_rows(df, features), features)


def spearman_matrix(df: DataFrame, features: Sequence[str] = FEATURES, key: str = "line_no") -> DataFrame:
    """Global Spearman matrix: Pearson of average ranks of the complete rows."""
    complete = complete_rows(df, features).withColumn("_scope", F.lit("global"))
    ranked = rank_columns(complete, ["_scope"], key, features)
    return correlation_long(ranked, features)


def pairwise_pearson(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Pearson per ordered feature pair over the rows where both values exist; a constant side gives null.

    Each pair's values are rows of their own, so that three short aggregates
    serve all pairs: one for each pair side by side would be too much code
    for Spark to run fast.
    """
    rows = df.select(F.array(*[F.col(f).cast("double") for f in features]).alias("_all"))
    first = rows.select("_all", F.posexplode("_all").alias("_i", "_a"))
    # From the feature itself on, so that each pair comes once.
    pairs = first.select("_i", "_a", F.posexplode(F.slice("_all", F.col("_i") + 1, len(features))).alias("_gap", "_b"))
    sums = pairs.groupBy("_i", "_gap").agg(
        F.regr_sxy("_b", "_a").alias("_sxy"), F.regr_sxx("_b", "_a").alias("_sxx"), F.regr_syy("_b", "_a").alias("_syy")
    )
    own = (F.col("_gap") == 0) & (F.col("_sxx") > 0)
    found = sums.select("_i", "_gap", F.when(own, F.lit(1.0)).otherwise(_ratio(F.col("_sxy"), F.col("_sxx") * F.col("_syy"))).alias("correlation"))
    named = [(a, b, min(i, j), abs(i - j)) for i, a in enumerate(features) for j, b in enumerate(features)]
    names = df.sparkSession.createDataFrame(named, "feature_1 string, feature_2 string, _i int, _gap int")
    return names.join(F.broadcast(found), ["_i", "_gap"], "left").select("feature_1", "feature_2", "correlation")


def qualifying_periods(df: DataFrame, features: Sequence[str] = FEATURES, min_years: int = 5, min_complete: int = 10) -> DataFrame:
    """Periods with at least ``min_years`` distinct years (before deletion) and enough complete rows."""
    complete = F.lit(True)
    for f in features:
        complete = complete & F.col(f).isNotNull()
    return (
        add_period(df)
        .groupBy("period_start", "period_label")
        .agg(F.countDistinct("year").alias("_years"), F.count_if(complete).alias("_complete"))
        .where((F.col("_years") >= min_years) & (F.col("_complete") >= min_complete))
        .select("period_start", "period_label")
    )


def scoped_rows(
    df: DataFrame,
    features: Sequence[str] = FEATURES,
    key: str = "line_no",
    include_global: bool = True,
    min_years: int = 5,
    min_complete: int = 10,
) -> DataFrame:
    """Complete rows once per scope they belong to: 'global' and their period's label if it qualifies."""
    periods = qualifying_periods(df, features, min_years, min_complete)
    complete = complete_rows(add_period(df), features)
    # One row per qualifying period: bounded by the year range.
    in_period = complete.join(F.broadcast(periods), ["period_start", "period_label"], "left_semi").select(
        F.col("period_label").alias("scope"), "period_start", key, *features
    )
    if not include_global:
        return in_period
    everywhere = complete.select(F.lit("global").alias("scope"), F.lit(None).cast("int").alias("period_start"), key, *features)
    return everywhere.unionByName(in_period)


def _pearson(scoped: DataFrame, features: Sequence[str]) -> DataFrame:
    pearson = correlation_long(scoped, features, ["scope"]).withColumnRenamed("correlation", "pearson")
    starts = scoped.groupBy("scope").agg(F.min("period_start").alias("period_start"))
    return pearson.join(F.broadcast(starts), "scope")


def scoped_pearson(df: DataFrame, features: Sequence[str] = FEATURES, key: str = "line_no", **scopes) -> DataFrame:
    """Pearson per scope, for results that need no ranks; ``scopes`` as in ``scoped_rows``."""
    return _pearson(scoped_rows(df, features, key, **scopes), features)


def scoped_correlations(df: DataFrame, features: Sequence[str] = FEATURES, key: str = "line_no", **scopes) -> DataFrame:
    """Pearson and Spearman per scope, ranks computed on each scope's rows; ``scopes`` as in ``scoped_rows``."""
    scoped = scoped_rows(df, features, key, **scopes)
    ranked = rank_columns(scoped, ["scope"], key, features)
    spearman = correlation_long(ranked, features, ["scope"]).withColumnRenamed("correlation", "spearman")
    return _pearson(scoped, features).join(spearman, ["scope", "feature_1", "feature_2"])


def top_correlations(pearson: DataFrame, features: Sequence[str] = FEATURES, n: int = 15) -> DataFrame:
    """The n largest then the n smallest upper-triangle correlations; a pair may be in both."""
    pos = {f: i for i, f in enumerate(features)}
    order = F.create_map(*[x for f, i in pos.items() for x in (F.lit(f), F.lit(i))])
    upper = pearson.withColumn("_i", order[F.col("feature_1")]).withColumn("_j", order[F.col("feature_2")]).where(
        (F.col("_i") < F.col("_j")) & F.col("correlation").isNotNull()
    )
    largest = upper.orderBy(F.desc("correlation"), "_i", "_j").limit(n).withColumn("kind", F.lit("largest"))
    smallest = upper.orderBy(F.asc("correlation"), "_i", "_j").limit(n).withColumn("kind", F.lit("smallest"))
    both = largest.unionByName(smallest)
    w = Window.partitionBy("kind").orderBy(
        F.when(F.col("kind") == "largest", -F.col("correlation")).otherwise(F.col("correlation")), "_i", "_j"
    )
    return both.withColumn("rank", F.row_number().over(w).cast("int")).select(
        "kind", "rank", "feature_1", "feature_2", "correlation"
    )


def tracked_pairs(correlations: DataFrame, value: str = "pearson", pairs=TRACKED_PAIRS) -> DataFrame:
    """Rows of the tracked feature pairs, labelled 'a-b'."""
    cond = F.lit(False)
    label = F.lit(None).cast("string")
    for a, b in pairs:
        hit = (F.col("feature_1") == a) & (F.col("feature_2") == b)
        cond = cond | hit
        label = F.when(hit, F.lit(f"{a}-{b}")).otherwise(label)
    return correlations.where(cond).withColumn("feature_pair", label)


def correlation_by_period(scoped: DataFrame, pairs=TRACKED_PAIRS) -> DataFrame:
    """Pearson of each tracked pair in the global scope and every qualifying period."""
    return tracked_pairs(scoped, "pearson", pairs).select(
        "feature_pair", "scope", F.col("pearson").alias("correlation")
    )


def correlation_drift(scoped: DataFrame, pairs=TRACKED_PAIRS, threshold: float = 0.2) -> DataFrame:
    """Last minus first qualifying period correlation per tracked pair; flagged above the threshold."""
    periods = tracked_pairs(scoped, "pearson", pairs).where(F.col("scope") != "global")
    fl = periods.groupBy("feature_pair").agg(
        F.min_by("pearson", "period_start").alias("first"), F.max_by("pearson", "period_start").alias("last")
    )
    change = F.col("last") - F.col("first")
    return fl.select("feature_pair", "first", "last", change.alias("change"), (F.abs(change) > threshold).alias("flagged"))
