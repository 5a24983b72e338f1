"""Readable text reports of the study's findings, rendered from its result tables."""

from __future__ import annotations

import os
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackscope.operators import correlation, hypothesis
from trackscope.plans import statistics
from trackscope.plans.tables import clean_shared


def cell_text(table: DataFrame, column: str) -> Column:
    """A value as text: numbers with four decimals, halves rounded away from zero; ``n/a`` for null."""
    value = F.col(column)
    if table.schema[column].dataType.typeName() in ("double", "float"):
        value = F.nanvl(value, F.lit(None)).try_cast("decimal(38,4)")
    return F.coalesce(value.cast("string"), F.lit("n/a"))


def block(table: DataFrame, columns: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """One row, ``text``: a line of column names and a line for each row of a small result table, in ``order``."""
    line = F.concat_ws(" | ", *[cell_text(table, c) for c in columns])
    rank = F.struct(*[c for i, o in enumerate(order) for c in ((F.col(o) if isinstance(o, str) else o).alias(f"o{i}"),)])
    lines = F.transform(F.array_sort(F.collect_list(F.struct(rank.alias("rank"), line.alias("line")))), lambda r: r["line"])
    return table.agg(F.array_join(F.concat(F.array(F.lit(" | ".join(columns))), lines), "\n").alias("text"))


def period_summary_report(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """One text report each on trends, dispersion, correlations and eras.

    With ``output_dir`` each is also written there as a text file of its own
    folder.
    """
    table = clean_shared(spark, base_dir)
    pearson = correlation.scoped_pearson(table)
    everywhere = pearson.where("scope = 'global'").select("feature_1", "feature_2", F.col("pearson").alias("correlation"))
    compared = hypothesis.compare_eras(table)
    eras = compared.join(hypothesis.significant_findings(compared).select("feature", "rank"), "feature")
    blocks = {
        "trends": [block(statistics.trend_analysis(spark, base_dir), ("feature", "first_mean", "last_mean", "change_pct", "trend_direction"), ["feature"])],
        "dispersion": [
            block(
                statistics.standardization_analysis(spark, base_dir),
                ("feature", "p_value", "variance_changing", "first_variance", "last_variance", "variance_change_pct", "direction"),
                [F.col("p_value").isNull(), "p_value", -F.col("levene_statistic"), "feature"],
            )
        ],
        "correlations": [
            block(correlation.top_correlations(everywhere, n=5), ("kind", "feature_1", "feature_2", "correlation"), ["kind", "rank"]),
            block(correlation.correlation_drift(pearson), ("feature_pair", "first", "last", "change", "flagged"), ["feature_pair"]),
        ],
        "eras": [block(eras, ("feature", "pre_mean", "post_mean", "mean_change_pct", "cohens_d", "effect_size", "u_pvalue"), ["rank"])],
    }
    placed = [b.select(F.lit(name).alias("analysis"), F.lit(i).alias("at"), "text") for name, parts in blocks.items() for i, b in enumerate(parts)]
    parts = reduce(DataFrame.unionByName, placed).groupBy("analysis").agg(F.array_sort(F.collect_list(F.struct("at", "text"))).alias("parts"))
    reports = parts.select("analysis", F.array_join("parts.text", "\n").alias("report"))
    if output_dir:
        reports = reports.coalesce(1)
        reports.select("report", "analysis").write.mode("overwrite").partitionBy("analysis").text(os.path.join(output_dir, "reports"))
    return reports
