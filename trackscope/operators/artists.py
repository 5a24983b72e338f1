"""Artist credits: id lists of the export, activity and change per artist, and profiles of genres."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackscope.config import FEATURES, YEAR_MAX, YEAR_MIN
from trackscope.functions.text import null_if_missing, parse_integral_year, parse_list_literal, strip_ws
from trackscope.operators.periods import add_period


def credited_ids(raw: DataFrame, list_col: str = "id_artists") -> DataFrame:
    """One row per (row, credited id) for list literals that parse; empty items dropped."""
    exploded = raw.withColumn("artist_id", F.explode(parse_list_literal(list_col)))
    return exploded.where(F.col("artist_id") != "")


def explode_id_list(raw: DataFrame, list_col: str = "id_artists", track_col: str = "id") -> DataFrame:
    """Distinct credited artist ids, sorted, with the number of distinct tracks crediting each."""
    return (
        credited_ids(raw.select(track_col, list_col), list_col)
        .groupBy("artist_id")
        .agg(F.countDistinct(track_col).alias("tracks"))
        .orderBy("artist_id")
    )


def approx_distinct_artists(
    raw: DataFrame, rsd: float = 0.01, year_min: int = YEAR_MIN, year_max: int = YEAR_MAX
) -> DataFrame:
    """Approximate distinct credited artist ids per year (HyperLogLog++, bounded memory per group)."""
    typed = raw.select(
        parse_integral_year(null_if_missing("year")).alias("year"), "id_artists"
    ).where(F.col("year").between(year_min, year_max))
    return (
        credited_ids(typed)
        .groupBy("year")
        .agg(F.approx_count_distinct("artist_id", rsd).alias("artists"))
    )


def credited_names(exclude: tuple[str, ...] = ("Unknown",), col: str = "artists") -> Column:
    """The distinct names in a comma-separated text, stripped, without empty ones and ``exclude``."""
    names = F.array_distinct(F.transform(F.split(F.col(col), ", "), lambda s: strip_ws(s)))
    return F.filter(names, lambda s: (s != "") & ~s.isin(*exclude))


def _sums(features: Sequence[str]) -> list[Column]:
    """Per feature its sum and number of values, to be added up again."""
    return [c for f in features for c in (F.sum(f).alias(f"{f}_sum"), F.count(f).alias(f"{f}_n"))]


def _added(features: Sequence[str]) -> list[Column]:
    """Means from sums and numbers of values over several groups; null without values."""
    return [F.try_divide(F.sum(f"{f}_sum"), F.sum(f"{f}_n")).alias(f) for f in features]


def genre_profile(clean: DataFrame, artists: DataFrame, list_col: str = "id_artists", features: Sequence[str] = FEATURES) -> DataFrame:
    """Tracks, their share of the period, and mean popularity and features per genre and five-year period.

    ``clean`` has the text list of credited artist ids, ``artists`` one row
    per artist with their genres. A track has each genre of its artists
    once. Tracks are added up by their list of artists first, so an artist
    or genre with a large share of the tracks is a few rows when joined.
    """
    measures = ("popularity", *features)
    tracks = add_period(clean).groupBy("period_start", list_col).agg(F.count(F.lit(1)).alias("tracks"), *_sums(measures))
    lists = tracks.select(list_col).distinct().select(list_col, F.explode(F.array_distinct(parse_list_literal(list_col))).alias("artist_id")).where("artist_id <> ''")
    genres = artists.select(F.col("id").alias("artist_id"), F.explode("genres").alias("genre")).where("genre <> ''")
    bridge = lists.join(genres, "artist_id").select(list_col, "genre").distinct()
    found = tracks.join(bridge, list_col).groupBy("genre", "period_start").agg(F.sum("tracks").alias("tracks"), *_added(measures))
    # One row per period, so it is safe to broadcast.
    totals = tracks.groupBy("period_start").agg(F.sum("tracks").alias("_all"))
    return found.join(F.broadcast(totals), "period_start").select(
        "genre", "period_start", "tracks", (F.col("tracks") / F.col("_all")).alias("share"), *measures
    )


def feature_drift(clean: DataFrame, features: Sequence[str] = FEATURES, least_change: float = 1e-9) -> DataFrame:
    """How each artist's feature means move across five-year periods, beside those of all tracks.

    Changes are counted from the artist's first period; amounts below
    ``least_change`` are 0. Artists with tracks in one period only are left
    out. Credits are added up per artist and period before they are
    compared, so an artist has at most one row per period.
    """
    tracks = add_period(clean)
    credits = tracks.withColumn("artist", F.explode(credited_names()))
    means = [F.avg(f).alias(f) for f in features]
    own = credits.groupBy("artist", "period_start").agg(F.count(F.lit(1)).alias("period_tracks"), *means)
    # One row per period, so it is safe to broadcast.
    every = tracks.groupBy("period_start").agg(*[F.avg(f).alias(f"all_{f}") for f in features])
    values = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("artist_mean"), F.col(f"all_{f}").alias("catalogue_mean")) for f in features])
    artist = Window.partitionBy("artist")
    rows = (
        own.join(F.broadcast(every), "period_start")
        .withColumns({"artist_tracks": F.sum("period_tracks").over(artist), "_periods": F.count(F.lit(1)).over(artist), "_values": values})
        .withColumn("_first", F.first("_values").over(artist.orderBy("period_start")))
        .where("_periods > 1")
        .select("artist", "period_start", "artist_tracks", "period_tracks", F.explode(F.arrays_zip("_values", "_first")).alias("_v"))
    )

    def change(c: str) -> Column:
        return F.col(f"_v._values.{c}") - F.col(f"_v._first.{c}")

    def settled(c: Column) -> Column:
        return F.when(F.abs(c) < least_change, F.lit(0.0)).otherwise(c)

    return rows.select(
        "artist", F.col("_v._values.feature").alias("feature"), "period_start", "artist_tracks", "period_tracks",
        F.col("_v._values.artist_mean").alias("artist_mean"), F.col("_v._values.catalogue_mean").alias("catalogue_mean"),
        settled(change("artist_mean")).alias("artist_change"), settled(change("catalogue_mean")).alias("catalogue_change"),
        settled(change("artist_mean") - change("catalogue_mean")).alias("drift"),
    )


def artist_year_activity(clean: DataFrame, exclude: tuple[str, ...] = ("Unknown",)) -> DataFrame:
    """Tracks per (artist, year) and the share of that year's rows crediting the artist.

    The names of a row are split on ', ', stripped, deduplicated within the
    row, and empty names or ``exclude`` dropped. Counting is a partially
    combined aggregate, so a hot artist collapses map-side.
    """
    credits = clean.select("year", F.explode(credited_names(exclude)).alias("artist"))
    per_artist = credits.groupBy("artist", "year").agg(F.count(F.lit(1)).alias("tracks"))
    # One row per year: bounded by the year range, so broadcasting it is safe.
    per_year = clean.groupBy("year").agg(F.count(F.lit(1)).alias("_rows"))
    return per_artist.join(F.broadcast(per_year), "year").select(
        "artist", "year", "tracks", (F.col("tracks") / F.col("_rows")).alias("share")
    )
