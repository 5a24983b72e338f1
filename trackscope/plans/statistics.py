"""Statistical jobs over the clean study table: trends, dispersion, correlations
and the before/after-2010 comparison."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackscope.config import FEATURES, MODEL_FEATURES
from trackscope.operators import correlation, hypothesis, profile, trend
from trackscope.plans.tables import SOUND_COLUMNS, clean, clean_shared
from trackscope.session import materialize
from trackscope.sources import files


def _trend_points(table: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Period statistics (one row per period, written once) and their means as trend points.

    The fit, the first-to-last change and the band all read the statistics;
    writing the small table once keeps each of them from rebuilding the
    clean table and its period medians.
    """
    stats = materialize(profile.period_stats(table), "period_stats")
    return stats, trend.period_means_long(stats)


def linear_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Least-squares trend of each feature's period means against period start."""
    _, points = _trend_points(clean(spark, base_dir))
    fit = trend.linear_trend(points)
    return trend.all_features(fit, FEATURES).select(
        "feature", "slope", "intercept", "p_value", "r_squared", F.coalesce("trend_direction", F.lit("none")).alias("trend_direction")
    )


def trend_band(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean, one-std band and fitted trend value per period and feature."""
    stats, points = _trend_points(clean(spark, base_dir))
    return trend.trend_band(stats, trend.linear_trend(points))


def mean_change(spark: SparkSession, base_dir: str) -> DataFrame:
    """First and last period mean per feature and the change between them."""
    return trend.mean_change(profile.period_stats(clean(spark, base_dir)))


def trend_analysis(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Per feature: linear trend of period means plus first-to-last change.

    With ``output_dir`` the period statistics table and a text report are
    written there.
    """
    stats, points = _trend_points(clean(spark, base_dir))
    fit = trend.linear_trend(points)
    fl = trend.first_last(points.where(F.col("mean").isNotNull()), "mean").select(
        "feature",
        F.col("first").alias("first_mean"),
        F.col("last").alias("last_mean"),
        trend.pct_change(F.col("first"), F.col("last")).alias("change_pct"),
    )
    out = trend.all_features(fit.join(fl, "feature", "full"), FEATURES).select(
        "feature",
        "slope",
        "p_value",
        "r_squared",
        F.coalesce("trend_direction", F.lit("none")).alias("trend_direction"),
        "first_mean",
        "last_mean",
        "change_pct",
    )
    if output_dir is not None:
        files.write_table(stats, output_dir, "period_stats")
        written = files.write_table(out, output_dir, "trend_analysis")
        _write_report(written, os.path.join(output_dir, "trend_report.txt"), "Trends of five-year period means")
        return written
    return out


def _write_report(table: DataFrame, path: str, title: str) -> None:
    """A plain-text report of a small result table (one line per row), written by Spark to any file system."""
    body = table.select(F.concat_ws(", ", *[F.concat(F.lit(f"{c}="), F.coalesce(F.col(c).cast("string"), F.lit("null"))) for c in table.columns]).alias("value"))
    header = table.sparkSession.createDataFrame([(title,)], "value string")
    header.unionByName(body).coalesce(1).write.mode("overwrite").text(path)


def variance_change(spark: SparkSession, base_dir: str) -> DataFrame:
    """First and last period variance per feature and whether spread shrank."""
    return trend.variance_change(profile.period_dispersion(clean(spark, base_dir)))


def levene_by_period(spark: SparkSession, base_dir: str) -> DataFrame:
    """Median-centred Levene test across five-year periods per feature."""
    return hypothesis.levene_by_period(clean(spark, base_dir))


def standardization_analysis(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Are tracks growing more uniform? Levene test and first-to-last variance change per feature."""
    table = clean_shared(spark, base_dir, SOUND_COLUMNS)
    dispersion = profile.period_dispersion(table)
    lev = hypothesis.levene_by_period(table)
    change = trend.variance_change(dispersion).select(
        "feature", "first_variance", "last_variance", F.col("change_pct").alias("variance_change_pct"), "direction"
    )
    out = trend.all_features(lev.withColumn("_tested", F.lit(True)).join(change, "feature", "left"), FEATURES).where("_tested")
    out = out.select(
        "feature", "levene_statistic", "p_value", "variance_changing", "first_variance", "last_variance",
        "variance_change_pct", "direction",
    )
    if output_dir is not None:
        files.write_table(dispersion, output_dir, "period_dispersion")
        written = files.write_table(out, output_dir, "standardization_analysis")
        _write_report(written, os.path.join(output_dir, "standardization_report.txt"), "Variance across five-year periods")
        return written
    return out


def pearson_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Global Pearson matrix of the nine features on complete rows."""
    return correlation.pearson_matrix(clean(spark, base_dir))


def spearman_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Global Spearman matrix of the nine features on complete rows."""
    return correlation.spearman_matrix(clean_shared(spark, base_dir, SOUND_COLUMNS))


def pairwise_pearson(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson of the eleven model features with pairwise deletion."""
    return correlation.pairwise_pearson(clean(spark, base_dir), MODEL_FEATURES)


def period_correlations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson and Spearman per qualifying five-year period."""
    scoped = correlation.scoped_correlations(clean_shared(spark, base_dir, SOUND_COLUMNS), include_global=False)
    return scoped.select(F.col("scope").alias("period_label"), "feature_1", "feature_2", "pearson", "spearman")


def correlation_analysis(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Global and per-period Pearson and Spearman correlations in one long table.

    With ``output_dir``: the global matrices as CSV with row labels, the top
    pairs and the drift of the tracked pairs.
    """
    scoped = correlation.scoped_correlations(clean_shared(spark, base_dir, SOUND_COLUMNS))
    out = scoped.select("scope", "feature_1", "feature_2", "pearson", "spearman")
    if output_dir is None:
        return out
    written = files.write_table(scoped, output_dir, "correlations")
    glob = written.where(F.col("scope") == "global")
    for kind in ("pearson", "spearman"):
        matrix = glob.groupBy("feature_1").pivot("feature_2", list(FEATURES)).agg(F.first(kind))
        files.write_csv(matrix.withColumnRenamed("feature_1", "feature"), os.path.join(output_dir, f"{kind}_global_csv"))
    pearson = glob.select("feature_1", "feature_2", F.col("pearson").alias("correlation"))
    files.write_table(correlation.top_correlations(pearson), output_dir, "top_correlations")
    files.write_table(correlation.correlation_drift(written), output_dir, "correlation_drift")
    return written.select("scope", "feature_1", "feature_2", "pearson", "spearman")


def top_correlations(spark: SparkSession, base_dir: str, n: int = 15) -> DataFrame:
    """The n strongest positive and negative pairs of the global Pearson matrix."""
    return correlation.top_correlations(correlation.pearson_matrix(clean(spark, base_dir)), n=n)


def correlation_by_period(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson of the tracked pairs globally and per qualifying period."""
    return correlation.correlation_by_period(correlation.scoped_pearson(clean_shared(spark, base_dir, SOUND_COLUMNS)))


def correlation_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """First-to-last period change of the tracked pairs' correlation."""
    return correlation.correlation_drift(correlation.scoped_pearson(clean_shared(spark, base_dir, SOUND_COLUMNS)))


def era_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean, median and population std per era and feature."""
    return trend.all_features(hypothesis.era_summary(hypothesis.era_moments(clean(spark, base_dir))), FEATURES)


def t_test(spark: SparkSession, base_dir: str) -> DataFrame:
    """Student's t test per feature between the eras."""
    return trend.all_features(hypothesis.t_test(hypothesis.era_moments(clean(spark, base_dir))), FEATURES)


def mann_whitney(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mann-Whitney U test per feature between the eras."""
    return trend.all_features(hypothesis.mann_whitney(clean_shared(spark, base_dir, SOUND_COLUMNS)), FEATURES)


def cohens_d(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cohen's d per feature between the eras."""
    return trend.all_features(hypothesis.cohens_d(hypothesis.era_moments(clean(spark, base_dir))), FEATURES)


def normality_test(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shapiro-Wilk check per feature and era on equal-size samples."""
    return hypothesis.normality_test(clean_shared(spark, base_dir, SOUND_COLUMNS))


def compare_eras(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """All before/after-2010 results per feature; optionally written with the findings summary."""
    out = hypothesis.compare_eras(clean_shared(spark, base_dir, SOUND_COLUMNS))
    if output_dir is None:
        return out
    written = files.write_table(out, output_dir, "era_tests")
    findings = files.write_table(hypothesis.significant_findings(written), output_dir, "significant_findings")
    _write_report(findings, os.path.join(output_dir, "era_report.txt"), "Significant differences before and after 2010")
    return written


def significant_findings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Era comparison split into significant and other features, ordered by effect."""
    return hypothesis.significant_findings(hypothesis.compare_eras(clean_shared(spark, base_dir, SOUND_COLUMNS)))


def levene_test(spark: SparkSession, base_dir: str) -> DataFrame:
    """Median-centred Levene test of equal variance between the two eras, per feature."""
    return hypothesis.era_levene(clean(spark, base_dir))


def csv_sink(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """The global Pearson matrix written as a headed CSV with row labels first, read back.

    Without ``output_dir`` a fresh folder under the shared checkpoint folder
    is used.
    """
    long = correlation.pearson_matrix(clean(spark, base_dir))
    wide = long.groupBy(F.col("feature_1").alias("feature")).pivot("feature_2", list(FEATURES)).agg(F.first("correlation"))
    wide = wide.select("feature", *FEATURES)
    folder = output_dir or files.fresh_folder(spark, "csv")
    path = os.path.join(folder, "correlation_pearson_global")
    files.write_csv(wide.coalesce(1), path)
    back = files.csv_scan(spark, path)
    return back.select("feature", *[F.col(f).cast("double").alias(f) for f in FEATURES])


def monotone_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each feature rises or falls over the years, without assuming a straight line."""
    return trend.monotone_trend(profile.yearly_means(clean(spark, base_dir), FEATURES))


def era_breaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """How well each year divides each feature into a before and an after."""
    return trend.era_breaks(clean(spark, base_dir))
