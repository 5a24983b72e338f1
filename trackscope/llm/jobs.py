"""Jobs over the text tables: functions of (spark, folder) that return a DataFrame.

A folder holds the Parquet tables ``documents``, ``labels``, ``embeddings``
and ``pages``. Token jobs read the byte-level tokenizer file from the folder
that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackscope.llm import licenses, mixture, near_duplicates, neighbours, packing, quality, repeats, token_files, warc, whitening
from trackscope.llm.storage import fresh_folder
from trackscope.sources.tables import read_table


def tokenizer_path() -> str:
    """The byte-level BPE tokenizer file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_id_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents as compressed token files and read back where each document's ids lie."""
    folder = fresh_folder(spark, "token-ids")
    files = token_files.write_token_files(read_table(spark, base_dir, "documents"), folder, tokenizer_path(), end_id=2)
    return token_files.read_token_files(files, folder)


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pack all documents into training sequences of 2048 tokens."""
    return packing.pack_documents(read_table(spark, base_dir, "documents"), tokenizer_path(), end_id=1)


def near_duplicate_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The near-duplicate class and number of links of every document."""
    return near_duplicates.near_duplicates(read_table(spark, base_dir, "documents"))


def mixed_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of every document a mix takes that gives the sources their target weights."""
    taken = mixture.mix(read_table(spark, base_dir, "documents"))
    return taken.select("doc_id", "size", "source_size", "target", "taken", "source")


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all pages to web archives, equal payloads once, and list the archives' records."""
    warc.register(spark)
    folder = fresh_folder(spark, "archives")
    warc.page_records(read_table(spark, base_dir, "pages")).write.format("warc").mode("append").save(folder)
    return warc.read_pages(spark, folder)


def license_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """The licences that every document names, and where."""
    return licenses.scan_licenses(read_table(spark, base_dir, "documents"))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return neighbours.nearest(read_table(spark, base_dir, "embeddings"), "id % 20 = 0")


LEAST_QUALITY = 0.3


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every document's quality with a network fitted on labelled documents that are not held out."""
    docs = read_table(spark, base_dir, "documents")
    scored = quality.add_score(docs.select("doc_id", "text"), quality.fitted(docs, read_table(spark, base_dir, "labels")))
    return scored.select("doc_id", quality.is_held_out().alias("held_out"), "score", (F.col("score") >= LEAST_QUALITY).cast("int").alias("predicted"))


def whitened_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """All vectors on their 32 widest principal axes, scaled to variance one."""
    return whitening.whiten(read_table(spark, base_dir, "embeddings"))


def unrepeated_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """What every document keeps once passages that a smaller document holds are taken out."""
    return repeats.describe_kept(read_table(spark, base_dir, "documents"))
