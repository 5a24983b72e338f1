"""Jobs that type, clean and reshape the historical track export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackscope.config import (
    CANONICAL_COLUMNS,
    DURATION_BOUNDS,
    FEATURES,
    POPULARITY_BOUNDS,
    RECENT_START,
    TEMPO_BOUNDS,
    YEAR_MAX,
    YEAR_MIN,
)
from trackscope.operators import cleaning, periods
from trackscope.operators.payloads import flatten_tracks
from trackscope.functions.text import normalize_list_string as normalize_list_expr
from trackscope.functions.dates import year_from_prefix as year_from_prefix_expr
from trackscope.plans.tables import catalog, clean, history, typed
from trackscope.sources import files
from trackscope.sources.tables import read_table


def coerce_numeric(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every numeric text column of the export as a double; junk becomes null."""
    return cleaning.coerce_numeric(catalog(spark, base_dir))


def clean_tracks(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """The clean study table; with ``output_dir`` it is also written as Parquet and CSV."""
    table = clean(spark, base_dir)
    if output_dir is None:
        return table
    return files.write_table_and_csv(table, output_dir, "clean_tracks")


def prepare_history(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Historical rows of 1980-2020, typed, in the canonical layout."""
    table = history(spark, base_dir)
    if output_dir is None:
        return table
    return files.write_table(table, output_dir, "prepared_history")


def normalize_list_string(spark: SparkSession, base_dir: str) -> DataFrame:
    """The export's artists text as plain comma-separated names."""
    return catalog(spark, base_dir).select("line_no", normalize_list_expr("artists").alias("artists"))


def year_from_prefix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Year from the first four characters of each release date, 0 on failure."""
    return catalog(spark, base_dir).select(
        "line_no", "release_date", year_from_prefix_expr("release_date").alias("year")
    )


def period_bucket(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five-year period of each clean track."""
    return periods.add_period(clean(spark, base_dir)).select("line_no", "year", "period_start", "period_label")


def decade_bucket(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decade of each complete clean track."""
    return periods.add_decade(clean(spark, base_dir)).select("line_no", "decade", "decade_label")


def modal_group_size(spark: SparkSession, base_dir: str) -> DataFrame:
    """Most common number of tracks per year in the prepared history (default 2000)."""
    from trackscope.operators.sampling import modal_group_size as modal

    return modal(history(spark, base_dir))


# Canonical column types: text names, whole-number year, everything else double.
CANONICAL_SCHEMA = tuple(
    (c, "string" if c in ("artists", "name") else "int" if c == "year" else "double") for c in CANONICAL_COLUMNS
)


def conform_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flattened search results in the canonical layout, payload-only columns kept at the end.

    Columns the search results lack (year and the audio features) are added
    as typed nulls, so the recent rows line up with the historical export.
    """
    recent = flatten_tracks(read_table(spark, base_dir, "track_payloads"))
    return cleaning.conform_schema(recent, CANONICAL_SCHEMA, keep_extra=True)


def filter_year_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed export rows whose numeric year lies in 1980-2025; null years dropped."""
    typed_rows = cleaning.coerce_numeric(catalog(spark, base_dir), columns=("year",), keep=("line_no",))
    return cleaning.filter_year_range(typed_rows, YEAR_MIN, YEAR_MAX)


def drop_incomplete(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed study-year rows that have all nine audio features."""
    return cleaning.drop_incomplete(typed(spark, base_dir), FEATURES)


def dedup_keep_first(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed study-year rows, the first line kept per (artists, name, year); null keys compare equal."""
    return cleaning.dedup_keep_first(typed(spark, base_dir), ["artists", "name", "year"], "line_no")


def impute_scoped_median(spark: SparkSession, base_dir: str) -> DataFrame:
    """Historical gaps in the features and duration filled with the historical median.

    Rows from 2021 on keep their nulls; the fallback is the overall median,
    then 0.
    """
    table = typed(spark, base_dir)
    return cleaning.impute_scoped_median(table, FEATURES + ("duration_ms",), F.col("year") < RECENT_START)


def clip_ranges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed study-year rows with unit features, loudness and popularity clamped to their bounds."""
    bounds = {**cleaning.DEFAULT_BOUNDS, "popularity": POPULARITY_BOUNDS}
    return cleaning.clip_ranges(typed(spark, base_dir), bounds)


def replace_out_of_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """Historical tempo and duration strictly outside their bounds replaced by the historical median."""
    bounds = {"tempo": TEMPO_BOUNDS, "duration_ms": DURATION_BOUNDS}
    return cleaning.replace_out_of_range(typed(spark, base_dir), bounds, F.col("year") < RECENT_START)


def fill_trim_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed rows with missing artists and names as ``Unknown`` and surrounding whitespace trimmed."""
    return cleaning.fill_trim_text(typed(spark, base_dir), ["artists", "name"]).select("line_no", "artists", "name")


def split_by_cutoff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each clean track's era: ``pre`` before 2010, ``post`` from 2010."""
    return periods.add_era(clean(spark, base_dir)).select("line_no", "year", "era")


def cleaning_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every value of the clean table that was imputed, clipped or replaced, with the text delivered for it."""
    return cleaning.cleaning_audit(catalog(spark, base_dir))


def dropped_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every export line that the clean table lacks, and why it was dropped."""
    return cleaning.dropped_lines(catalog(spark, base_dir))
