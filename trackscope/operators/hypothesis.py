"""Two-era comparisons and variance tests of the audio features.

All features go through one plan: the wide table is unpivoted to
(group, feature, value) once, and each test is a pair of partially combined
aggregates over it. P-values are evaluated on the per-feature result rows
only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackscope.config import ERA_CUTOFF, FEATURES, SEED, SIGNIFICANCE, YEAR_MAX
from trackscope.functions.stats import f_upper_p, normal_two_sided_p, t_two_sided_p
from trackscope.operators.periods import add_era, add_period
from trackscope.operators.ranks import average_ranks, value_counts
from trackscope.operators.trend import all_features
from trackscope.session import ship_package


def long_values(df: DataFrame, group: str, features: Sequence[str] = FEATURES, key: str | None = None) -> DataFrame:
    """(group, [key], feature, value) for non-null values."""
    ids = [group] + ([key] if key else [])
    long = df.select(*ids, *features).unpivot(ids, list(features), "feature", "value")
    return long.where(F.col("value").isNotNull() & F.col(group).isNotNull())


def era_long(df: DataFrame, features: Sequence[str] = FEATURES, cutoff: int = ERA_CUTOFF, key: str | None = None) -> DataFrame:
    return long_values(add_era(df, cutoff=cutoff), "era", features, key)


def era_moments(df: DataFrame, features: Sequence[str] = FEATURES, cutoff: int = ERA_CUTOFF) -> DataFrame:
    """Per feature: n, mean, median, sample and population variance of each era."""
    # Grouped by feature and era, so that each exact median is merged in a task of its own.
    per_era = era_long(df, features, cutoff).groupBy("feature", "era").agg(
        F.count("value").alias("n"),
        F.avg("value").alias("mean"),
        F.median("value").alias("median"),
        F.var_samp("value").alias("vs"),
        F.var_pop("value").alias("vp"),
    )
    return per_era.groupBy("feature").agg(
        *[F.max(F.when(F.col("era") == e, F.col(s))).alias(f"{s}_{e}") for s in ("n", "mean", "median", "vs", "vp") for e in ("pre", "post")]
    )


def era_summary(moments: DataFrame) -> DataFrame:
    pre, post = F.col("mean_pre"), F.col("mean_post")
    return moments.select(
        "feature",
        F.col("mean_pre").alias("pre_mean"),
        F.col("mean_post").alias("post_mean"),
        F.col("median_pre").alias("pre_median"),
        F.col("median_post").alias("post_median"),
        F.sqrt("vp_pre").alias("pre_std"),
        F.sqrt("vp_post").alias("post_std"),
        (F.try_divide(post - pre, pre) * 100.0).alias("mean_change_pct"),
    )


def t_test(moments: DataFrame) -> DataFrame:
    """Student's two-sample t with pooled sample variances, pre minus post, two-sided."""
    n1, n2 = F.col("n_pre").cast("double"), F.col("n_post").cast("double")
    dof = n1 + n2 - 2.0
    sp2 = ((n1 - 1.0) * F.col("vs_pre") + (n2 - 1.0) * F.col("vs_post")) / dof
    t = F.try_divide(F.col("mean_pre") - F.col("mean_post"), F.sqrt(sp2 * (1.0 / n1 + 1.0 / n2)))
    return moments.select("feature", t.alias("t_statistic"), t_two_sided_p(t, dof).alias("p_value"))


def effect_size_label(d: Column) -> Column:
    a = F.abs(d)
    return (
        F.when(a < 0.2, F.lit("Negligible"))
        .when(a < 0.5, F.lit("Small"))
        .when(a < 0.8, F.lit("Medium"))
        .when(a.isNotNull(), F.lit("Large"))
    )


def cohens_d(moments: DataFrame) -> DataFrame:
    """(pre_mean - post_mean) / s, s pooling population variances with n - 1 weights; 0 if s is 0."""
    n1, n2 = F.col("n_pre").cast("double"), F.col("n_post").cast("double")
    s = F.sqrt(((n1 - 1.0) * F.col("vp_pre") + (n2 - 1.0) * F.col("vp_post")) / (n1 + n2 - 2.0))
    d = F.when(s == 0, F.lit(0.0)).otherwise(F.try_divide(F.col("mean_pre") - F.col("mean_post"), s))
    return moments.select("feature", d.alias("cohens_d"), effect_size_label(d).alias("effect_size"))


def mann_whitney(df: DataFrame, features: Sequence[str] = FEATURES, cutoff: int = ERA_CUTOFF) -> DataFrame:
    """Two-sided Mann-Whitney U of pre against post, normal approximation with tie and continuity corrections."""
    long = era_long(df, features, cutoff)
    counts = value_counts(long, ["feature"], "value", {"cnt_pre": F.col("era") == "pre"})
    ranked = average_ranks(counts, ["feature"], "value")
    cnt = F.col("cnt").cast("double")
    per = ranked.groupBy("feature").agg(
        F.sum(F.col("cnt_pre").cast("double") * F.col("rank")).alias("r_pre"),
        F.sum(F.col("cnt_pre")).cast("double").alias("n1"),
        F.sum("cnt").cast("double").alias("n"),
        F.sum(cnt * cnt * cnt - cnt).alias("ties"),
    )
    n1, n = F.col("n1"), F.col("n")
    n2 = n - n1
    u = F.col("r_pre") - n1 * (n1 + 1.0) / 2.0
    s2 = n1 * n2 / 12.0 * ((n + 1.0) - F.col("ties") / (n * (n - 1.0)))
    z = F.try_divide(F.abs(u - n1 * n2 / 2.0) - 0.5, F.sqrt(s2))
    return per.select(
        "feature",
        F.when((n1 > 0) & (n2 > 0), u).alias("u_statistic"),
        F.when((n1 > 0) & (n2 > 0) & (s2 > 0), normal_two_sided_p(z)).alias("p_value"),
    )


def levene(df: DataFrame, group: str, features: Sequence[str] = FEATURES, min_values: int = 2) -> DataFrame:
    """Median-centred Levene test across the groups of ``group`` (each with >= ``min_values`` values).

    W is the one-way ANOVA F of |x - group median|. The table of
    medians (groups x features) is bounded by the number of groups and
    broadcast back to the rows.
    """
    values = long_values(df, group, features)
    medians = values.groupBy(group, "feature").agg(F.median("value").alias("_median"))
    z = values.join(F.broadcast(medians), [group, "feature"]).withColumn("_z", F.abs(F.col("value") - F.col("_median")))
    long = z.groupBy(group, "feature").agg(
        F.count("_z").alias("n"), F.avg("_z").alias("zbar"), F.var_pop("_z").alias("zvar")
    ).where(F.col("n") >= min_values)
    overall = long.groupBy("feature").agg(
        F.count(F.lit(1)).alias("k"),
        F.sum("n").alias("total"),
        (F.sum(F.col("n") * F.col("zbar")) / F.sum("n")).alias("zmean"),
    )
    parts = long.join(overall, "feature").groupBy("feature", "k", "total").agg(
        F.sum(F.col("n") * F.pow(F.col("zbar") - F.col("zmean"), 2)).alias("between"),
        F.sum(F.col("n") * F.col("zvar")).alias("within"),
    )
    k, N = F.col("k").cast("double"), F.col("total").cast("double")
    w = F.try_divide((N - k) * F.col("between"), (k - 1.0) * F.col("within"))
    p = f_upper_p(w, k - 1.0, N - k)
    return parts.where(F.col("k") >= 2).select(
        "feature",
        w.alias("levene_statistic"),
        p.alias("p_value"),
        (p < SIGNIFICANCE).alias("variance_changing"),
    )


def levene_by_period(df: DataFrame, features: Sequence[str] = FEATURES, last_year: int = YEAR_MAX) -> DataFrame:
    return levene(add_period(df, last_year=last_year), "period_start", features)


def era_levene(df: DataFrame, features: Sequence[str] = FEATURES, cutoff: int = ERA_CUTOFF) -> DataFrame:
    return levene(add_era(df, cutoff=cutoff), "era", features, min_values=1)


def normality_samples(
    df: DataFrame,
    features: Sequence[str] = FEATURES,
    cutoff: int = ERA_CUTOFF,
    max_sample: int = 5000,
    key: str = "line_no",
    seed: int = SEED,
) -> DataFrame:
    """Per feature, m = min(max_sample, n_pre, n_post) random values of each era.

    A seeded hash orders each (feature, era) group; the per-group quota is a
    literal bound, so the window is planned as a group limit that trims each
    partition before the shuffle.
    """
    long = era_long(df, features, cutoff, key)
    sizes = long.groupBy("feature").agg(
        F.least(F.lit(max_sample), F.count_if(F.col("era") == "pre"), F.count_if(F.col("era") == "post")).alias("m")
    )
    spark = df.sparkSession
    if int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold", "1000")) < max_sample:
        spark.conf.set("spark.sql.optimizer.windowGroupLimitThreshold", str(max_sample))
    w = Window.partitionBy("feature", "era").orderBy(F.xxhash64(F.lit(seed), F.col("feature"), F.col(key)), F.col(key))
    limited = long.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= max_sample)
    # One row per feature: bounded.
    return limited.join(F.broadcast(sizes), "feature").where(F.col("_r") <= F.col("m")).select("feature", "era", "value", "m")


def normality_test(df: DataFrame, features: Sequence[str] = FEATURES, cutoff: int = ERA_CUTOFF, max_sample: int = 5000) -> DataFrame:
    """Shapiro-Wilk p of each era's sample per feature; is_normal when both exceed 0.05."""
    from trackscope.functions.shapiro import shapiro_p_groups

    ship_package(df.sparkSession)
    samples = normality_samples(df, features, cutoff, max_sample)
    ps = samples.groupBy("feature", "era").applyInPandas(
        shapiro_p_groups, "feature string, era string, m bigint, p double"
    )
    out = ps.groupBy("feature").agg(
        F.max("m").alias("sample_size"),
        F.max(F.when(F.col("era") == "pre", F.col("p"))).alias("pre_p"),
        F.max(F.when(F.col("era") == "post", F.col("p"))).alias("post_p"),
    )
    return out.select(
        "feature",
        F.col("sample_size").cast("bigint").alias("sample_size"),
        "pre_p",
        "post_p",
        ((F.col("pre_p") > SIGNIFICANCE) & (F.col("post_p") > SIGNIFICANCE)).alias("is_normal"),
    )


def compare_eras(df: DataFrame, features: Sequence[str] = FEATURES, cutoff: int = ERA_CUTOFF) -> DataFrame:
    """All era results per feature in one 17-column table."""
    moments = era_moments(df, features, cutoff)
    summary = era_summary(moments)
    tt = t_test(moments).withColumnRenamed("p_value", "t_pvalue")
    mw = mann_whitney(df, features, cutoff).withColumnRenamed("p_value", "u_pvalue")
    d = cohens_d(moments)
    lev = era_levene(df, features, cutoff).select(
        "feature", F.col("p_value").alias("lev_pvalue"), (F.col("p_value") < SIGNIFICANCE).alias("variance_changed")
    )
    norm = normality_test(df, features, cutoff).select("feature", "is_normal")
    joined = summary.join(tt, "feature", "left").join(mw, "feature", "left").join(d, "feature", "left")
    joined = joined.join(lev, "feature", "left").join(norm, "feature", "left")
    return all_features(joined, features).select(
        "feature", "pre_mean", "post_mean", "mean_change_pct", "pre_std", "post_std", "pre_median", "post_median",
        "t_statistic", "t_pvalue", "u_statistic", "u_pvalue", "cohens_d", "effect_size", "lev_pvalue",
        "variance_changed", "is_normal",
    )


def significant_findings(compared: DataFrame) -> DataFrame:
    """Significant (Mann-Whitney p < 0.05) features first, then by signed d descending."""
    sig = F.coalesce(F.col("u_pvalue") < SIGNIFICANCE, F.lit(False))
    ranked = compared.select("feature", sig.alias("significant"), "cohens_d", "u_pvalue")
    w = Window.orderBy(F.desc("significant"), F.desc_nulls_last("cohens_d"), "feature")
    total = Window.partitionBy()
    # Nine rows: a global window over the result table is cheap.
    return ranked.withColumn("rank", F.row_number().over(w).cast("int")).withColumn(
        "n_significant", F.sum(F.col("significant").cast("bigint")).over(total)
    )

