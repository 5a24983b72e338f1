"""Trends of period means and first-to-last changes across periods."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackscope.config import FEATURES, SIGNIFICANCE
from trackscope.functions.stats import normal_two_sided_p, t_two_sided_p
from trackscope.operators.profile import unpivot_wide


def period_means_long(period_stats: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """(period_start, feature, mean, std) from the wide period statistics."""
    renamed = period_stats.select(
        "period_start",
        *[F.col(f"{f}_mean").alias(f"{f}__mean") for f in features],
        *[F.col(f"{f}_std").alias(f"{f}__std") for f in features],
    )
    return unpivot_wide(renamed, ["period_start"], features, ["mean", "std"])


def pct_change(first: Column, last: Column) -> Column:
    """(last - first) / first * 100 with a signed base, 0 when first is 0."""
    return F.when(first == 0, F.lit(0.0)).otherwise((last - first) / first * 100.0)


def linear_trend(points: DataFrame, x: str = "period_start", y: str = "mean", by: str = "feature") -> DataFrame:
    """Unweighted least squares of y on x per group: slope, intercept, r_squared, p, direction.

    A flat series (no spread in x or y) has r = 0, so it is never
    significant. Fewer than 2 points give nulls and 'none'; with exactly 2
    the p-value is undefined (no degrees of freedom) and null.
    """
    pts = points.where(F.col(y).isNotNull())
    fit = pts.groupBy(by).agg(
        F.count(F.lit(1)).alias("_n"),
        F.regr_sxx(F.col(y), F.col(x)).alias("_sxx"),
        F.regr_syy(F.col(y), F.col(x)).alias("_syy"),
        F.regr_sxy(F.col(y), F.col(x)).alias("_sxy"),
        F.avg(F.col(x).cast("double")).alias("_mx"),
        F.avg(F.col(y)).alias("_my"),
    )
    n, sxx, syy, sxy = F.col("_n"), F.col("_sxx"), F.col("_syy"), F.col("_sxy")
    enough = n >= 2
    slope = F.when(enough & (sxx > 0), sxy / sxx)
    r = F.when(enough & (sxx * syy > 0), sxy / F.sqrt(sxx * syy)).when(enough, F.lit(0.0))
    dof = n - 2
    r_c = F.least(F.lit(1.0), F.greatest(F.lit(-1.0), r))
    t = F.when(F.abs(r_c) < 1.0, r_c * F.sqrt(dof / ((1.0 - r_c) * (1.0 + r_c))))
    p = F.when(dof > 0, F.when(F.abs(r_c) >= 1.0, F.lit(0.0)).otherwise(t_two_sided_p(t, dof)))
    out = fit.select(
        by,
        slope.alias("slope"),
        F.when(slope.isNotNull(), F.col("_my") - slope * F.col("_mx")).alias("intercept"),
        p.alias("p_value"),
        F.when(enough, r * r).alias("r_squared"),
    )
    sig = F.col("p_value") < SIGNIFICANCE
    direction = (
        F.when(sig & (F.col("slope") > 0), F.lit("increasing"))
        .when(sig & (F.col("slope") < 0), F.lit("decreasing"))
        .otherwise(F.lit("none"))
    )
    return out.withColumn("trend_direction", direction)


def all_features(df: DataFrame, features: Sequence[str], by: str = "feature") -> DataFrame:
    """Left-join a per-feature result onto the full feature list (features without data keep nulls)."""
    names = df.sparkSession.createDataFrame([(f, i) for i, f in enumerate(features)], f"{by} string, _pos int")
    return names.join(df, by, "left").orderBy("_pos").drop("_pos")


def first_last(long: DataFrame, value: str, order: str = "period_start", by: str = "feature") -> DataFrame:
    """Per group: the value at the lowest and at the highest ``order``, and the group size."""
    return long.groupBy(by).agg(
        F.min_by(value, order).alias("first"),
        F.max_by(value, order).alias("last"),
        F.count(F.lit(1)).alias("_groups"),
    )


def mean_change(period_stats: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """First and last period mean per feature and the percentage change."""
    fl = first_last(period_means_long(period_stats, features), "mean")
    return fl.select(
        "feature",
        F.col("first").alias("first_mean"),
        F.col("last").alias("last_mean"),
        pct_change(F.col("first"), F.col("last")).alias("change_pct"),
    )


def variance_change(dispersion: DataFrame) -> DataFrame:
    """First and last period variance per feature with at least 2 periods, and whether it shrank."""
    fl = first_last(dispersion, "variance").where(F.col("_groups") >= 2)
    return fl.select(
        "feature",
        F.col("first").alias("first_variance"),
        F.col("last").alias("last_variance"),
        pct_change(F.col("first"), F.col("last")).alias("change_pct"),
        F.when(F.col("last") < F.col("first"), F.lit("decreasing")).otherwise(F.lit("increasing")).alias("direction"),
    )


def trend_band(period_stats: DataFrame, trend: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Per period and feature: mean, mean +- std and the fitted trend value."""
    long = period_means_long(period_stats, features).where(F.col("mean").isNotNull())
    # One fit row per feature: a bounded, broadcastable table.
    joined = long.join(F.broadcast(trend.select("feature", "slope", "intercept")), "feature", "left")
    return joined.select(
        "period_start",
        "feature",
        "mean",
        (F.col("mean") - F.col("std")).alias("lower"),
        (F.col("mean") + F.col("std")).alias("upper"),
        (F.col("intercept") + F.col("slope") * F.col("period_start")).alias("fitted"),
    )


def monotone_trend(yearly: DataFrame, digits: int = 9) -> DataFrame:
    """Mann-Kendall test and median slope of each feature's (year, mean), the means rounded to ``digits`` decimals first.

    ``s`` counts the pairs of years that rise less those that fall; its
    variance allows for equal means. ``slope`` is the median over all pairs
    of the change per year. A feature with fewer than two years has no
    slope, z or p-value. Pairs are of years, not of tracks.
    """
    long = yearly.select("feature", "year", F.round("mean", digits).alias("mean"))
    years = long.groupBy("feature").agg(F.count("mean").alias("n"))
    known = long.where(F.col("mean").isNotNull())
    ties = known.groupBy("feature", "mean").count().groupBy("feature").agg(F.expr("sum(count * (count - 1) * (2 * count + 5))").alias("ties"))
    later = known.select("feature", F.col("year").alias("later"), F.col("mean").alias("then"))
    change = F.col("then") - F.col("mean")
    pairs = known.join(later, "feature").where("later > year").groupBy("feature").agg(
        F.sum(F.signum(change)).cast("bigint").alias("s"), F.median(change / (F.col("later") - F.col("year"))).alias("slope")
    )
    n, s = F.col("n"), F.coalesce("s", F.lit(0)).cast("bigint")
    spread = F.sqrt((n * (n - 1) * (2 * n + 5) - F.col("ties")) / 18.0)
    z = F.when(n >= 2, F.when(s == 0, F.lit(0.0)).otherwise((s - F.signum(s)) / spread))
    p = F.when(n >= 2, normal_two_sided_p(F.abs(z)))
    direction = F.when((p < SIGNIFICANCE) & (s > 0), "increasing").when((p < SIGNIFICANCE) & (s < 0), "decreasing").otherwise("none")
    return years.join(ties, "feature", "left").join(pairs, "feature", "left").select(
        "feature", n.cast("int").alias("years"), s.alias("s"), z.alias("z"), p.alias("p_value"), "slope", direction.alias("trend_direction")
    )


def era_breaks(df: DataFrame, features: Sequence[str] = FEATURES, year: str = "year") -> DataFrame:
    """For each feature and year taken as a cut, the means before it and from it on, and the share of variance between them.

    ``rank`` orders a feature's cuts by that share, so the first one divides
    the feature best. A constant feature has no share and no rank. Rows are
    added up by year first; the rest works on a row per feature and year.
    """
    stats = df.groupBy(year).agg(*[c for f in features for c in (F.count(f).alias(f"{f}__n"), F.avg(f).alias(f"{f}__mean"), F.var_pop(f).alias(f"{f}__var"), F.min(f).alias(f"{f}__low"), F.max(f).alias(f"{f}__high"))])
    yearly = unpivot_wide(stats, [year], features, ["n", "mean", "var", "low", "high"]).where("n > 0")
    whole, earlier = Window.partitionBy("feature"), Window.partitionBy("feature").orderBy(year).rowsBetween(Window.unboundedPreceding, -1)
    total = F.sum(F.col("n") * F.col("mean"))
    middle = yearly.withColumns({"_all": F.sum("n").over(whole), "_mean": total.over(whole) / F.sum("n").over(whole)})
    # Sums about the overall mean, so that large means don't drown small differences.
    above = F.col("n") * (F.col("mean") - F.col("_mean"))
    parts = middle.withColumns(
        {
            "_varies": F.min("low").over(whole) < F.max("high").over(whole), "_n1": F.sum("n").over(earlier), "_s1": F.sum(above).over(earlier),
            "_squares": F.sum(F.col("n") * F.col("var") + above * (F.col("mean") - F.col("_mean"))).over(whole),
        }
    ).where("_n1 > 0")
    n1, n2 = F.col("_n1"), F.col("_all") - F.col("_n1")
    before, after = F.col("_s1") / n1, -F.col("_s1") / n2
    share = F.when(F.col("_varies"), n1 * n2 / F.col("_all") * (before - after) * (before - after) / F.col("_squares"))
    cuts = parts.select(
        "feature", F.col(year).alias("cut_year"), (F.col("_mean") + before).alias("before_mean"), (F.col("_mean") + after).alias("after_mean"), F.when(share.isNotNull(), F.least(share, F.lit(1.0))).alias("explained")
    )
    order = Window.partitionBy("feature").orderBy(F.desc_nulls_last(F.round("explained", 12)), "cut_year")
    return cuts.withColumn("rank", F.when(F.col("explained").isNotNull(), F.row_number().over(order)).cast("int"))
