"""From raw documents to packed training sequences, in four stages.

Each stage takes (spark, documents, folder) and returns a DataFrame, which is
written as Parquet and read again as the next stage's documents. ``folder``
holds the tables that a stage needs besides, such as the quality labels.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackscope.llm import mixture, near_duplicates, packing, quality
from trackscope.llm.jobs import LEAST_QUALITY, tokenizer_path
from trackscope.session import materialize
from trackscope.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop the documents whose text scores below 0.3.

    Every row is judged by its own text, so repeated rows and null ids stay
    or go like any other; null and empty texts are scored as empty ones. An
    empty table stays empty.
    """
    score = "score"
    while score in docs.columns:
        score += "_"
    net = quality.fitted(docs, read_table(spark, base_dir, "labels"))
    return quality.add_score(docs, net, name=score).where(F.col(score) >= LEAST_QUALITY).select(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one row of each near-duplicate class, the one with the smallest id; a null id comes last.

    Ids may be null or come more than once, so rows are told apart by keys of
    their own. Null and empty texts are in no class, and all their rows stay.
    """
    rows = materialize(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "rows")
    texts = rows.select("row", F.col("doc.text").alias("text"))
    classes = near_duplicates.near_duplicates(texts, id_col="row").where("n_links > 0").select(F.col("doc_id").alias("row"), "class_id")
    linked = materialize(classes.join(rows.select("row", F.col("doc.doc_id").alias("doc_id")), "row"), "linked")
    first = F.min(F.struct(F.isnull("doc_id"), "doc_id", "row"))["row"]
    others = linked.join(linked.groupBy("class_id").agg(first.alias("row")), "row", "left_anti")
    return rows.join(others, "row", "left_anti").select("doc.*")


def mixed(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Take each source by its weight, repeating documents where a source is too small.

    Null texts have no words. They count like any document when a source is
    taken whole, and a null source is a source of its own.
    """
    return mixture.take_mix(docs).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences of 2048."""
    return packing.pack_documents(docs, tokenizer_path(), end_id=1)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", good_documents),
    ("near_duplicates", one_of_each),
    ("mixture", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a folder."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, base_dir), name)
    return docs
