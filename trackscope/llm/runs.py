"""Periodic runs: stretches of a text in which a few words repeat over and over.

Words are read in order, and each one's earlier occurrence says by how many
words the text lags behind itself there. While the lag stays the same, the
match on that diagonal grows; where it ends, a long enough match is a run.

A frequent word has many earlier occurrences, all but one of no use. So lags
of 3 or 4 words are looked up by 4 words in a row, lags of 5 to 8 by 8, and
so on: within a run, the nearest earlier occurrence of so many words is
exactly one period back. That makes one lag a word and scale, and a scale
takes only the words whose surroundings repeated at the scale before.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackscope.llm.words import mix, slices, span_hashes
from trackscope.session import ship_package

LEAST_WORDS = 6
LEAST_REPEATS = 4

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def split_words(encoded: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words between white space, and each text's first word (with the end)."""
    data = np.frombuffer(b" ".join(encoded) + b" ", np.uint8)
    edges = np.flatnonzero(np.diff(~_SPACE[data], prepend=False, append=False))
    hashes = span_hashes(data, edges[::2], edges[1::2])
    return hashes, np.concatenate([[0], np.searchsorted(edges[::2], np.cumsum([len(x) + 1 for x in encoded]))])


def find_runs(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Rows (start, length, period) of the runs of all texts, by start, then period."""
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    ends = bounds[1:][text]
    grams, at, size = mix(words ^ mix(text.astype(np.uint64) + _FACTOR)), np.arange(len(words)), 1
    found = [np.zeros((0, 3), np.int64)]
    while len(at):
        order = np.argsort(grams, kind="stable")
        same = grams[order[1:]] == grams[order[:-1]]
        earlier, later = order[:-1][same], order[1:][same]
        lag = np.zeros(len(at), np.int64)
        lag[later] = at[later] - at[earlier]
        lag[(lag > size) | (2 * lag <= size)] = 0
        begins = np.flatnonzero(np.diff(lag, prepend=-1).astype(bool) | (np.diff(at, prepend=-2) != 1))
        period = lag[begins]
        length = np.diff(begins, append=len(at)) + size - 1 + period
        long_enough = (period > 0) & (length >= np.maximum(LEAST_WORDS, LEAST_REPEATS * period))
        found.append(np.stack([at[begins] - period, length, period], axis=1)[long_enough])
        # Twice as many words in a row can only repeat where both halves do.
        repeated = np.zeros(len(words) + 1, bool)
        repeated[at[earlier]] = repeated[at[later]] = True
        known = np.zeros(len(words) + 1, np.uint64)
        known[at] = grams
        at = at[repeated[at] & (at + 2 * size <= ends[at])]
        at = at[repeated[at + size]]
        grams = mix(known[at] * _FACTOR + known[at + size])
        size *= 2
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _of_texts(texts: list[str | None]) -> Iterator[tuple[list[tuple[int, int, int]], str]]:
    """Each text's runs, and its words without the repeats."""
    for _, encoded in slices(texts, lower=False):
        words, bounds = split_words(encoded)
        runs = find_runs(words, bounds)
        cover = np.zeros(len(words) + 1, np.int64)
        np.add.at(cover, runs[:, 0] + runs[:, 2], 1)
        np.add.at(cover, runs[:, 0] + runs[:, 1], -1)
        kept = np.cumsum(cover) == 0
        first = np.searchsorted(runs[:, 0], bounds)
        for i, one in enumerate(encoded):
            own = runs[first[i] : first[i + 1]] - [bounds[i], 0, 0]
            left = one.split() if not len(own) else compress(one.split(), kept[bounds[i] : bounds[i + 1]])
            yield [tuple(r) for r in own.tolist()], b" ".join(left).decode("utf-8", "surrogatepass")


def add_runs(docs: DataFrame, text_col: str = "text", runs: str = "runs", collapsed: str = "collapsed") -> DataFrame:
    """Add each text's periodic runs, and the text without the repeats.

    A run is a longest stretch of words that repeats its first ``period``
    words at least four times in all and has six words or more. It is given
    as (start, length, period), counted in words from 0, in order. The
    collapsed text keeps the first period of every run and joins the words by
    single spaces. Null and empty texts have no runs and an empty collapsed
    text. Rows are taken one by one, so repeated rows, null ids and other
    columns stay as they are; columns with the two new names are replaced.
    """
    ship_package(docs.sparkSession)
    kind = "array<struct<start: long, length: long, period: long>>"
    old = [c for c in docs.columns if c not in (runs, collapsed)]
    rows = docs.select(*(F.col(f"`{c}`") for c in old), F.col(text_col).alias("__text"))
    entry = pa.list_(pa.struct([(c, pa.int64()) for c in ("start", "length", "period")]))

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, left = [], []
            for own, rest in _of_texts(batch.column(len(old)).to_pylist()):
                found.append([dict(zip(("start", "length", "period"), r, strict=True)) for r in own])
                left.append(rest)
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(old)], pa.array(found, entry), pa.array(left, pa.string())], [*old, runs, collapsed])

    schema = rows.select(*(F.col(f"`{c}`") for c in old), F.lit(None).cast(kind).alias(runs), F.lit(None).cast("string").alias(collapsed)).schema
    return rows.mapInArrow(look, schema)


def describe_runs(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the longest one, and digests of all runs and of the collapsed text."""
    rows = add_runs(docs.select("doc_id", "text")).drop("text")
    best = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.when(F.size("runs") > 0, F.concat(F.array_join(lines, "\n"), F.lit("\n"))).otherwise("")
    return rows.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"),
        (-F.col("best.start")).alias("start"), F.col("best.length").alias("length"), (-F.col("best.period")).alias("period"),
        F.expr("1000 * best.length div -best.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
