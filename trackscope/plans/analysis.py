"""Descriptive jobs over the clean study table: period statistics, dispersion,
plot numbers, profiles of the recent slice, samples and artist credits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trackscope.operators import artists, profile, sampling
from trackscope.operators.payloads import latest_by_id
from trackscope.plans.tables import SOUND_COLUMNS, catalog, clean, clean_shared
from trackscope.sources import files
from trackscope.sources.tables import read_table


def period_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean, median and sample std of each feature per five-year period, with counts."""
    return profile.period_stats(clean(spark, base_dir))


def yearly_means(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean of the dashboard features per release year."""
    return profile.yearly_means(clean(spark, base_dir))


def period_dispersion(spark: SparkSession, base_dir: str) -> DataFrame:
    """Variance, std, IQR, mean and cv per period and feature."""
    return profile.period_dispersion(clean(spark, base_dir))


def table_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nulls per column and summary statistics of the clean table."""
    return profile.table_summary(clean(spark, base_dir))


def box_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Box-plot numbers per period and feature."""
    return profile.box_stats(clean_shared(spark, base_dir, SOUND_COLUMNS))


def era_box_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Box-plot numbers per era and feature."""
    return profile.era_box_stats(clean_shared(spark, base_dir, SOUND_COLUMNS))


def density_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Kernel density grid per period and feature (violin-plot numbers)."""
    return profile.density_grid(clean(spark, base_dir))


def recent_profile(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Column profile of the recent slice (2021-2025) of the clean table.

    With ``output_dir`` the profile, the first ten rows and the top values of
    the slice are written there.
    """
    recent = profile.recent_slice(clean_shared(spark, base_dir))
    out = profile.column_profile(recent)
    if output_dir:
        files.write_table(profile.preview_rows(recent), output_dir, "recent_preview")
        files.write_table(profile.top_values(recent), output_dir, "recent_top_values")
        return files.write_table(out, output_dir, "recent_profile")
    return out


def top_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five most frequent values per non-constant column of the recent slice."""
    return profile.top_values(profile.recent_slice(clean_shared(spark, base_dir)))


def preview_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """First ten rows of the recent slice by line number."""
    return profile.preview_rows(
        profile.recent_slice(clean(spark, base_dir)),
        columns=["line_no", "artists", "name", "year", "popularity"],
    )


def sample_n(spark: SparkSession, base_dir: str, n: int = 10000) -> DataFrame:
    """Uniform sample of exactly min(n, rows) clean tracks."""
    return sampling.sample_n(clean(spark, base_dir), n).select("line_no", "year", "popularity", "few")


def stratified_sample(spark: SparkSession, base_dir: str, budget: int = 100000) -> DataFrame:
    """Per-year random sample with a fixed quota per year."""
    return sampling.stratified_sample(clean(spark, base_dir), budget).select("line_no", "year")


def approx_period_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate quartiles per period and feature."""
    return profile.approx_period_quantiles(clean(spark, base_dir))


def approx_distinct_artists(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct credited artist ids per year."""
    return artists.approx_distinct_artists(catalog(spark, base_dir))


def explode_id_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct artist ids credited in the export, with track counts."""
    return artists.explode_id_list(catalog(spark, base_dir))


def artist_year_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tracks and share of the year per credited artist."""
    return artists.artist_year_activity(clean(spark, base_dir))


def genre_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tracks, share and mean sound of each artist genre per five-year period."""
    latest = latest_by_id(read_table(spark, base_dir, "artist_payloads"), ("fetched_at", "seq"), ("genres",))
    return artists.genre_profile(clean(spark, base_dir, keep=("line_no", "id_artists")), latest)


def feature_drift_by_artist(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the sound of each artist's tracks moves across periods, compared with the whole catalogue."""
    return artists.feature_drift(clean_shared(spark, base_dir))


def profile_spread(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether tracks grow more alike, all features taken together."""
    return profile.profile_spread(clean_shared(spark, base_dir, SOUND_COLUMNS))
