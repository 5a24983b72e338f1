"""Time buckets: five-year periods, decades and the two eras."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackscope.config import ERA_CUTOFF, FEATURES, YEAR_MAX


def period_start(year_col: str = "year", width: int = 5):
    return (F.floor(F.col(year_col) / width) * width).cast("int")


def period_label(start, width: int = 5, last_year: int = YEAR_MAX):
    end = F.least(start + F.lit(width - 1), F.lit(last_year))
    return F.concat_ws("-", start.cast("string"), end.cast("string"))


def add_period(df: DataFrame, year_col: str = "year", width: int = 5, last_year: int = YEAR_MAX) -> DataFrame:
    """Add ``period_start`` (floor(year / width) * width) and ``period_label`` ('start-end')."""
    start = period_start(year_col, width)
    return df.withColumns({"period_start": start, "period_label": period_label(start, width, last_year)})


def add_decade(
    df: DataFrame,
    year_col: str = "year",
    required: Sequence[str] = FEATURES,
) -> DataFrame:
    """Drop rows lacking the year or a required column, then add ``decade`` and ``decade_label``."""
    complete = df.dropna(subset=[year_col, *required])
    decade = (F.floor(F.col(year_col) / 10) * 10).cast("int")
    return complete.withColumns({"decade": decade, "decade_label": F.concat(decade.cast("string"), F.lit("s"))})


def add_era(df: DataFrame, year_col: str = "year", cutoff: int = ERA_CUTOFF) -> DataFrame:
    """Add ``era``: 'pre' before the cutoff year, 'post' from it on; both eras share one scan."""
    return df.withColumn("era", F.when(F.col(year_col) < cutoff, F.lit("pre")).when(F.col(year_col).isNotNull(), F.lit("post")))


def split_by_cutoff(df: DataFrame, year_col: str = "year", cutoff: int = ERA_CUTOFF) -> tuple[DataFrame, DataFrame]:
    """Rows before the cutoff year and rows from it on."""
    return df.where(F.col(year_col) < cutoff), df.where(F.col(year_col) >= cutoff)
