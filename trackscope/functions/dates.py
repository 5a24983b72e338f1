"""Year extraction from release dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from trackscope.functions.text import col_of


def year_from_prefix(c: str | Column) -> Column:
    """The first four characters as an integer year; null, short or non-digit text gives 0."""
    head = F.substr(col_of(c), F.lit(1), F.lit(4))
    return F.when(head.rlike(r"^[0-9]{4}$"), head.cast("int")).otherwise(F.lit(0))


def release_year(c: str | Column) -> Column:
    """Calendar year of a YYYY, YYYY-MM or YYYY-MM-DD date (a bare year is January 1); else null."""
    d = col_of(c)
    full = (
        F.when(d.rlike(r"^[0-9]{4}$"), F.concat(d, F.lit("-01-01")))
        .when(d.rlike(r"^[0-9]{4}-[0-9]{2}$"), F.concat(d, F.lit("-01")))
        .when(d.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), d)
    )
    return F.year(F.try_to_date(full, "yyyy-MM-dd"))
