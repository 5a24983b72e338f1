"""Aggregate profiles of the track table: per-period statistics, dispersion,
box-plot and density numbers, table summaries and column profiles.

Every operator aggregates wide first (one ``groupBy`` with an aggregate per
feature, partially combined map-side) and unpivots the small result, so the
row-level data is never multiplied by the number of features before the
shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackscope.config import FEATURES, RECENT_START, YEAR_MAX
from trackscope.operators.periods import add_era, add_period

DASHBOARD_FEATURES = ("danceability", "energy", "valence", "acousticness", "tempo", "loudness")


def unpivot_wide(df: DataFrame, ids: Sequence[str], features: Sequence[str], suffixes: Sequence[str]) -> DataFrame:
    """Turn columns ``<feature>__<suffix>`` into rows ``(ids..., feature, suffix...)``."""
    structs = [
        F.struct(F.lit(f).alias("feature"), *[F.col(f"{f}__{s}").alias(s) for s in suffixes])
        for f in features
    ]
    return df.select(*ids, F.explode(F.array(*structs)).alias("_u")).select(*ids, "_u.*")


def feature_values(df: DataFrame, ids: Sequence[str], features: Sequence[str]) -> DataFrame:
    """One row per input row and feature: ``(ids..., feature, value)``, nulls kept.

    Grouping these rows by ``(ids..., feature)`` gives every feature its own
    group, so exact percentile buffers of different features are merged in
    different tasks rather than all features of an id in one.
    """
    entries = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features])
    return df.select(*ids, F.explode(entries).alias("_e")).select(*ids, "_e.feature", "_e.value")


def period_stats(df: DataFrame, features: Sequence[str] = FEATURES, last_year: int = YEAR_MAX) -> DataFrame:
    """Per five-year period: mean, median and sample std of each feature, and the row count."""
    ids = ["period_start", "period_label"]
    long = feature_values(add_period(df, last_year=last_year), ids, features)
    per_feature = long.groupBy(*ids, "feature").agg(
        F.avg("value").alias("mean"),
        F.median("value").alias("median"),
        F.stddev_samp("value").alias("std"),
        F.count(F.lit(1)).alias("rows"),
    )
    # One row per period and feature: a table bounded by the calendar, folded back to one row per period.
    wide = per_feature.groupBy(*ids).agg(
        *[
            F.max(F.when(F.col("feature") == f, F.col(stat))).alias(f"{f}_{stat}")
            for f in features
            for stat in ("mean", "median", "std")
        ],
        F.max("rows").alias("track_count"),
    )
    return wide.withColumn("year", F.col("period_start"))


def yearly_means(df: DataFrame, features: Sequence[str] = DASHBOARD_FEATURES) -> DataFrame:
    """Mean of each chosen feature per year, long: (year, feature, mean)."""
    wide = df.groupBy("year").agg(*[F.avg(f).alias(f"{f}__mean") for f in features])
    return unpivot_wide(wide, ["year"], features, ["mean"])


def period_dispersion(df: DataFrame, features: Sequence[str] = FEATURES, last_year: int = YEAR_MAX) -> DataFrame:
    """Per period and feature with at least 2 values: variance, std, IQR, mean, cv and row count."""
    ids = ["period_start", "period_label"]
    long = feature_values(add_period(df, last_year=last_year), ids, features)
    per_feature = long.groupBy(*ids, "feature").agg(
        F.count(F.lit(1)).alias("track_count"),
        F.count("value").alias("n"),
        F.var_samp("value").alias("variance"),
        F.stddev_samp("value").alias("std"),
        F.percentile("value", F.array(F.lit(0.25), F.lit(0.75))).alias("q"),
        F.avg("value").alias("mean"),
    )
    cv = F.when(F.col("mean") == 0, F.lit(0.0)).otherwise(F.col("std") / F.col("mean"))
    return per_feature.where(F.col("n") >= 2).select(
        "period_start",
        "period_label",
        "feature",
        "variance",
        "std",
        (F.col("q")[1] - F.col("q")[0]).alias("iqr"),
        cv.alias("cv"),
        "mean",
        "track_count",
    )


def table_summary(df: DataFrame, numeric: Sequence[str] = FEATURES + ("duration_ms",)) -> DataFrame:
    """Per column: row count and nulls; mean, median and sample std for the numeric columns.

    One pass over one row per input row and column, grouped by column, so
    each column's exact median buffer is merged in a task of its own.
    """
    entries = F.array(
        *[
            F.struct(
                F.lit(pos).alias("pos"),
                F.lit(c).alias("column"),
                (F.col(c).cast("double") if c in numeric else F.lit(None).cast("double")).alias("value"),
                F.col(c).isNull().alias("missing"),
            )
            for pos, c in enumerate(df.columns)
        ]
    )
    long = df.select(F.explode(entries).alias("_e")).select("_e.*")
    per_column = long.groupBy("pos", "column").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if("missing").cast("bigint").alias("nulls"),
        F.avg("value").alias("mean"),
        F.median("value").alias("median"),
        F.stddev_samp("value").alias("std"),
    )
    # Every column gets a row, also for an empty table: the schema's columns, joined to their figures.
    columns = df.sparkSession.createDataFrame(list(enumerate(df.columns)), "pos int, column string")
    return (
        columns.join(per_column, ["pos", "column"], "left")
        .orderBy("pos")
        .select(
            "column",
            F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
            F.coalesce("nulls", F.lit(0)).cast("bigint").alias("nulls"),
            "mean",
            "median",
            "std",
        )
    )


def box_stats(df: DataFrame, features: Sequence[str] = FEATURES, last_year: int = YEAR_MAX) -> DataFrame:
    """Box-plot numbers per period and feature: quartiles, mean, 1.5-IQR whiskers, outlier count.

    Two passes over one value per row and feature: quartiles per (period,
    feature), each merged in its own task; then the fences (a table of
    periods x features, broadcast because the calendar bounds it) and one
    conditional aggregate for the whiskers and outlier counts.
    """
    return _boxes(feature_values(add_period(df, last_year=last_year), ["period_start"], features), "period_start")


def era_box_stats(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Box-plot numbers of each feature before the cutoff year and from it on, as in ``box_stats``."""
    return _boxes(feature_values(add_era(df), ["era"], features), "era")


def _boxes(long: DataFrame, group: str) -> DataFrame:
    """Box-plot numbers per group and feature from one value a row; there are few groups."""
    keys = [group, "feature"]
    quart = long.groupBy(*keys).agg(
        F.percentile("value", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("q"),
        F.avg("value").alias("mean"),
        F.count("value").alias("n"),
    )
    iqr = F.col("q")[2] - F.col("q")[0]
    fences = quart.select(*keys, (F.col("q")[0] - 1.5 * iqr).alias("lo"), (F.col("q")[2] + 1.5 * iqr).alias("hi"))
    v = F.col("value")
    inside = (v >= F.col("lo")) & (v <= F.col("hi"))
    whiskers = (
        long.join(F.broadcast(fences), keys)
        .groupBy(*keys)
        .agg(
            F.min(F.when(inside, v)).alias("lower_whisker"),
            F.max(F.when(inside, v)).alias("upper_whisker"),
            F.count_if(v.isNotNull() & ~inside).alias("outliers"),
        )
    )
    return quart.join(whiskers, keys).where(F.col("n") > 0).select(
        group,
        "feature",
        "n",
        F.col("q")[0].alias("q1"),
        F.col("q")[1].alias("median"),
        F.col("q")[2].alias("q3"),
        "mean",
        "lower_whisker",
        "upper_whisker",
        F.col("outliers").cast("bigint").alias("outliers"),
    )


def profile_spread(df: DataFrame, features: Sequence[str] = FEATURES, last_year: int = YEAR_MAX) -> DataFrame:
    """How far tracks lie from the typical track of their period, over all features at once.

    Features are scaled by their deviation over all rows, so their units
    don't matter; the typical track has the period's means. ``change_pct``
    compares a period's mean distance with the earliest one's.
    """
    tracks = add_period(df, last_year=last_year)
    ids = ["period_start", "period_label"]
    scales = tracks.agg(*[F.when(F.min(f) < F.max(f), F.stddev_pop(f)).otherwise(1.0).alias(f"{f}__std") for f in features])
    # One row, and one row per period: safe to broadcast.
    centres = tracks.groupBy(*ids).agg(*[F.avg(f).alias(f"{f}__mean") for f in features]).crossJoin(F.broadcast(scales))
    squares = [F.pow((F.col(f) - F.col(f"{f}__mean")) / F.col(f"{f}__std"), 2) for f in features]
    distances = tracks.join(F.broadcast(centres), ids).select(*ids, F.sqrt(reduce(Column.__add__, squares)).alias("distance"))
    spread = distances.groupBy(*ids).agg(F.count(F.lit(1)).alias("tracks"), F.avg("distance").alias("mean_distance"), F.median("distance").alias("median_distance"))
    first = F.first("mean_distance").over(Window.orderBy("period_start"))
    change = F.when(first == 0, F.lit(0.0)).otherwise((F.col("mean_distance") - first) / first * 100)
    return spread.withColumn("change_pct", change)


def density_grid(
    df: DataFrame,
    features: Sequence[str] = FEATURES,
    points: int = 100,
    last_year: int = YEAR_MAX,
) -> DataFrame:
    """Gaussian kernel density per period and feature on an evenly spaced grid.

    Bandwidth h = sample std * n^(-1/5); the grid runs from min - 2h to
    max + 2h. Values are first counted per distinct value, so the kernel sum
    costs distinct values x grid points rather than rows x grid points.
    """
    periods = add_period(df, last_year=last_year)
    aggs = []
    for f in features:
        aggs += [
            F.count(f).alias(f"{f}__n"),
            F.stddev_samp(f).alias(f"{f}__std"),
            F.min(f).alias(f"{f}__vmin"),
            F.max(f).alias(f"{f}__vmax"),
        ]
    wide = periods.groupBy("period_start").agg(*aggs)
    # At least two distinct values exactly when the minimum is below the maximum.
    stats = unpivot_wide(wide, ["period_start"], features, ["n", "std", "vmin", "vmax"]).where(
        F.col("vmin") < F.col("vmax")
    )
    lo = F.col("vmin") - 2 * F.col("h")
    hi = F.col("vmax") + 2 * F.col("h")
    grid = (
        stats.withColumn("h", F.col("std") * F.pow(F.col("n").cast("double"), F.lit(-0.2)))
        .withColumn("point", F.explode(F.sequence(F.lit(0), F.lit(points - 1))))
        .withColumn("x", lo + F.col("point") * (hi - lo) / (points - 1))
        .select("period_start", "feature", "point", "x", "h", "n")
    )
    long = periods.select("period_start", *features).unpivot(["period_start"], list(features), "feature", "value")
    counts = (
        long.where(F.col("value").isNotNull())
        .groupBy("period_start", "feature", "value")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )
    # The grid has periods x features x points rows, bounded by the year range.
    kernel = F.col("cnt") * F.exp(-0.5 * F.pow((F.col("x") - F.col("value")) / F.col("h"), 2))
    dens = (
        counts.join(F.broadcast(grid), ["period_start", "feature"])
        .groupBy("period_start", "feature", "point", "x", "h", "n")
        .agg(F.sum(kernel).alias("k"))
    )
    return dens.select(
        "period_start",
        "feature",
        "point",
        "x",
        (F.col("k") / (F.col("n") * F.col("h") * F.lit(math.sqrt(2 * math.pi)))).alias("density"),
    )


def render_value(c: Column, dtype: str) -> Column:
    """Value as text; doubles in Python's shortest round-trip form (``repr``)."""
    if dtype != "double":
        return c.cast("string")
    s = c.cast("string")
    mant = F.regexp_extract(s, r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)$", 0)
    sign = F.regexp_extract(s, r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)$", 1)
    lead = F.regexp_extract(s, r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)$", 2)
    frac = F.regexp_replace(F.regexp_extract(s, r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)$", 3), "0+$", "")
    exp = F.regexp_extract(s, r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)$", 4).try_cast("int")
    digits = F.concat(lead, frac)
    sci_mant = F.when(frac == "", lead).otherwise(F.concat(lead, F.lit("."), frac))
    sci = F.concat(
        sign,
        sci_mant,
        F.lit("e"),
        F.when(exp < 0, F.lit("-")).otherwise(F.lit("+")),
        F.lpad(F.abs(exp).cast("string"), 2, "0"),
    )
    # Java writes 1e-3 <= |x| < 1e7 positionally, Python 1e-4 <= |x| < 1e16.
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    pad = exp - F.length(frac)
    big = F.when(
        pad >= 0,
        F.concat(sign, digits, F.repeat(F.lit("0"), pad), F.lit(".0")),
    ).otherwise(
        F.concat(sign, F.substr(digits, F.lit(1), exp + 1), F.lit("."), F.substr(digits, exp + 2, F.length(digits)))
    )
    return (
        F.when(mant == "", s)
        .when(exp == -4, small)
        .when((exp >= 7) & (exp < 16), big)
        .otherwise(sci)
    )


def recent_slice(clean: DataFrame, start: int = RECENT_START, end: int = YEAR_MAX) -> DataFrame:
    return clean.where(F.col("year").between(start, end))


def _value_counts(df: DataFrame) -> DataFrame:
    """Non-null values counted per (column, value), then rendered as text.

    Values are keyed by their plain string form (exact for text, lossless
    for numbers) and counted with a partially combined aggregate, so a hot
    value never sits whole in one task; only the distinct values are then
    rendered, doubles in Python's shortest round-trip form.
    """
    types = dict(df.dtypes)
    structs = []
    for i, c in enumerate(df.columns):
        numeric = types[c] in ("double", "float", "int", "bigint", "smallint", "tinyint")
        structs.append(
            F.struct(
                F.lit(c).alias("column"),
                F.lit(i).alias("position"),
                F.lit(types[c] in ("double", "float")).alias("is_double"),
                F.col(c).cast("string").alias("raw"),
                (F.col(c).cast("double") if numeric else F.lit(None).cast("double")).alias("num"),
            )
        )
    long = df.select(F.explode(F.array(*structs)).alias("_u")).select("_u.*").where(F.col("raw").isNotNull())
    counts = long.groupBy("column", "position", "is_double", "raw", "num").agg(F.count(F.lit(1)).alias("cnt"))
    text = F.when(F.col("is_double"), render_value(F.col("num"), "double")).otherwise(F.col("raw"))
    return counts.withColumn("text", text).drop("raw", "is_double")


def column_profile(df: DataFrame) -> DataFrame:
    """Per column of ``df``: rows, non-null and distinct counts, constant and empty flags."""
    rows = df.agg(F.count(F.lit(1)).alias("rows"))
    per_col = _value_counts(df).groupBy("column", "position").agg(
        F.sum("cnt").alias("non_null"),
        F.count(F.lit(1)).alias("distinct"),
        F.min("text").alias("some_value"),
    )
    # One row per column of the input: bounded by the schema.
    cols = df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(df.columns)], "column string, position int")
    joined = cols.join(per_col, ["column", "position"], "left").crossJoin(F.broadcast(rows))
    non_null = F.coalesce(F.col("non_null"), F.lit(0)).cast("bigint")
    distinct = F.coalesce(F.col("distinct"), F.lit(0)).cast("bigint")
    is_constant = (distinct == 1) & (F.col("rows") > 0)
    return joined.orderBy("position").select(
        "column",
        F.col("rows").cast("bigint").alias("rows"),
        non_null.alias("non_null"),
        distinct.alias("distinct"),
        is_constant.alias("is_constant"),
        F.when(is_constant, F.col("some_value")).alias("constant_value"),
        (F.col("rows") == 0).alias("is_empty"),
    )


def top_values(df: DataFrame, n: int = 5) -> DataFrame:
    """The n most frequent non-null values of each column with more than one distinct value.

    Ties go to the lower value (numeric order for numbers). ``row_number``
    with a small limit is planned as a window group limit, which keeps only
    the local top n of each column before the shuffle.
    """
    counts = _value_counts(df).withColumnRenamed("cnt", "count")
    distinct = counts.groupBy("column").agg(F.count(F.lit(1)).alias("_distinct"))
    order = Window.partitionBy("column").orderBy(F.desc("count"), F.asc("num"), F.asc("text"))
    ranked = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
    return (
        ranked.join(distinct.where(F.col("_distinct") > 1), "column", "left_semi")
        .select("column", F.col("rank").cast("int").alias("rank"), F.col("text").alias("value"), "count")
    )


def preview_rows(df: DataFrame, n: int = 10, order_col: str = "line_no", columns: Sequence[str] | None = None) -> DataFrame:
    """The first n rows by ``order_col`` (a top-n, not a full sort)."""
    out = df.orderBy(order_col).limit(n)
    return out.select(*columns) if columns else out


def approx_period_quantiles(
    df: DataFrame,
    features: Sequence[str] = FEATURES,
    accuracy: int = 1000,
    last_year: int = YEAR_MAX,
) -> DataFrame:
    """Approximate quartiles per period and feature (rank error about 1/accuracy of n).

    ``percentile_approx`` keeps a bounded sketch per group, so memory does
    not grow with the input; the returned values are input values.
    """
    probs = F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))
    aggs = [F.percentile_approx(f, probs, accuracy).alias(f"{f}__q") for f in features]
    wide = add_period(df, last_year=last_year).groupBy("period_start").agg(*aggs)
    long = unpivot_wide(wide, ["period_start"], features, ["q"])
    return long.where(F.col("q").isNotNull()).select(
        "period_start",
        "feature",
        F.col("q")[0].alias("q25"),
        F.col("q")[1].alias("q50"),
        F.col("q")[2].alias("q75"),
    )
