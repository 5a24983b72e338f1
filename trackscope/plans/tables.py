"""Shared inputs of the catalogue jobs: the clean study table and its slices.

Each job reads the raw tables from a catalogue folder and derives what it
needs with Spark, so the work of every job grows with its input tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from trackscope.config import FEATURES, YEAR_MAX, YEAR_MIN
from trackscope.operators import cleaning
from trackscope.session import materialize
from trackscope.sources.tables import read_table, spread_small_scan


def catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """The historical export as delivered: every value is text, parsed downstream."""
    return spread_small_scan(read_table(spark, base_dir, "catalog_tracks"))


def clean(spark: SparkSession, base_dir: str, keep: Sequence[str] = ("id", "line_no")) -> DataFrame:
    """The clean study table built from the historical export, with the delivered columns in ``keep``."""
    return cleaning.clean_tracks(catalog(spark, base_dir), keep=keep)


def history(spark: SparkSession, base_dir: str) -> DataFrame:
    """The historical export for 1980-2020 in the canonical layout."""
    return cleaning.prepare_history(catalog(spark, base_dir))


def typed(spark: SparkSession, base_dir: str) -> DataFrame:
    """The export typed in the canonical layout for the study years (1980-2025), nothing filled or dropped."""
    return cleaning.prepare_history(catalog(spark, base_dir), YEAR_MIN, YEAR_MAX)


def clean_shared(spark: SparkSession, base_dir: str, columns: Sequence[str] | None = None) -> DataFrame:
    """The clean table, or only its ``columns``, written once to the shared checkpoint folder.

    For jobs that read the clean table in several branches: cleaning (a full
    scan, a dedup shuffle and two median rounds) runs once instead of once
    per branch, and the lineage is cut so a lost executor does not replay it.
    """
    if columns is None:
        return materialize(clean(spark, base_dir), "clean")
    keep = [c for c in ("id", "line_no") if c in columns]
    return materialize(clean(spark, base_dir, keep).select(*columns), "clean")


# What the statistics of the audio features over time read.
SOUND_COLUMNS = ("line_no", "year", *FEATURES)
