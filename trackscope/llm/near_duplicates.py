"""Documents whose sets of five-word shingles have a Jaccard similarity of 0.8 or more.

Documents with equal shingle sets form one class. Classes that agree in a
band of MinHash values are compared: value by value in steps, dropping a pair
as soon as the posterior probability that it reaches the threshold falls
below a tolerance (BayesLSH), then exactly on the shingle sets.

Nothing is cut off for frequent keys. A large bucket is split into blocks,
and each pair of blocks is compared in a task of its own, which returns link
counts and a spanning forest instead of pairs.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackscope.llm.batches import whole_groups
from trackscope.llm.components import connected_components
from trackscope.llm.words import shingle_hashes, slices, word_hashes
from trackscope.session import materialize, ship_package

WIDTH = 5
THRESHOLD = 0.8
BANDS, BAND_VALUES = 20, 4  # a pair at the threshold shares no band once in 38,000
TOLERANCE = 1e-4
STEP = 16
BLOCK = 512

_FACTORS = np.random.default_rng(11).integers(1, 1 << 63, BANDS * BAND_VALUES, dtype=np.uint64) | np.uint64(1)


def _sets(texts: list[str | None]) -> Iterator[np.ndarray]:
    """Each text's distinct shingle hashes, sorted. A text without words is one shingle, an empty one none."""
    for first, encoded in slices(texts):
        hashes, bounds = shingle_hashes(*word_hashes(encoded), WIDTH)
        for i, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)):
            if b == a and texts[first + i]:
                yield np.frombuffer(hashlib.blake2b(encoded[i], digest_size=8).digest(), np.uint64)
            else:
                yield np.unique(hashes[a:b])


def _key(shingles: bytes) -> bytes | None:
    return hashlib.blake2b(shingles, digest_size=16).digest() if shingles else None


def _signed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        sets = list(_sets(batch["text"].tolist()))
        full = [i for i, s in enumerate(sets) if len(s)]
        values = np.zeros((len(sets), len(_FACTORS)), "<u4")
        for at in range(0, len(full), 256):
            rows = full[at : at + 256]
            joined = np.concatenate([sets[i] for i in rows])
            starts = np.cumsum([0, *(len(sets[i]) for i in rows[:-1])])
            for k, factor in enumerate(_FACTORS):
                values[rows, k] = np.minimum.reduceat(joined * factor, starts) >> np.uint64(32)
        keys = [_key(s.tobytes()) for s in sets]
        yield pd.DataFrame({"id": batch["id"], "set_key": keys, "minhash": [v.tobytes() for v in values]})


def _with_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Candidates with their shingle sets; a row whose id came again with another text is not the candidate."""
    for batch in batches:
        sets = [s.tobytes() for s in _sets(batch["text"].tolist())]
        same = [_key(s) == k for s, k in zip(sets, batch["set_key"], strict=True)]
        yield batch.drop(columns=["text", "set_key"]).assign(shingles=sets)[same]


def least_matches(threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> dict[int, int]:
    """After each number of compared values, the fewest matches that keep a pair.

    With a uniform prior, m matches of n make P(similarity >= t) the chance
    that n + 1 trials with success probability t have at most m successes.
    """
    out = {}
    for n in range(STEP, len(_FACTORS) + 1, STEP):
        total = 0.0
        for m in range(n + 1):
            total += math.comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
            if total >= tolerance:
                out[n] = m
                break
    return out


def _jaccard(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact similarity of the pairs of sets."""
    sizes = np.array([len(s) for s in sets])
    if len(left) <= 4 * len(sets):
        both = np.array([len(np.intersect1d(sets[i], sets[j], assume_unique=True)) for i, j in zip(left, right, strict=True)])
    else:
        joined = np.concatenate(sets)
        values, column, seen = np.unique(joined, return_inverse=True, return_counts=True)
        row = np.repeat(np.arange(len(sets)), sizes)
        shared = seen[column] > 1  # others are in no intersection
        columns = np.cumsum(seen > 1) - 1
        both = np.zeros(len(left))
        for at in range(0, int(columns[-1]) + 1, 4096):
            part = shared & (columns[column] >= at) & (columns[column] < at + 4096)
            table = np.zeros((len(sets), 4096), np.float32)
            table[row[part], columns[column[part]] - at] = 1
            both += (table @ table.T)[left, right]
    return both / (sizes[left] + sizes[right] - both)


def links_within(group: pd.DataFrame, least: dict[int, int], threshold: float = THRESHOLD) -> pd.DataFrame:
    """Links among one bucket's rows (one block, or between two blocks): node, root and number of linked documents."""
    n, block = len(group), group["block"].to_numpy()
    if block[0] == group["i"].iloc[0] == group["j"].iloc[0]:
        left, right = np.triu_indices(n, 1)
    else:
        a, b = np.flatnonzero(block == group["i"].iloc[0]), np.flatnonzero(block == group["j"].iloc[0])
        left, right = np.repeat(a, len(b)), np.tile(b, len(a))
    values = np.frombuffer(b"".join(group["minhash"]), "<u4").reshape(n, -1)
    matches = np.zeros(len(left), np.int64)
    for end, fewest in least.items():
        matches += (values[left, end - STEP : end] == values[right, end - STEP : end]).sum(1)
        keep = matches >= fewest
        left, right, matches = left[keep], right[keep], matches[keep]
    # A pair that shares buckets in several bands belongs to the first.
    keys = np.zeros((n, BANDS), np.int64)
    for row, (at, bands) in enumerate(zip(group["keys"], group["bands"], strict=True)):
        keys[row, bands] = at
    for band in range(group["band"].iloc[0]):
        again = (keys[left, band] == keys[right, band]) & (keys[left, band] != 0)
        left, right = left[~again], right[~again]
    if len(left):
        close = _jaccard([np.frombuffer(s, np.uint64) for s in group["shingles"]], left, right) >= threshold
        left, right = left[close], right[close]
    links, copies, root = np.zeros(n, np.int64), group["copies"].to_numpy(), np.arange(n)
    np.add.at(links, left, copies[right])
    np.add.at(links, right, copies[left])
    while len(left) and (root[left] != root[right]).any():
        lower = np.minimum(root[left], root[right])
        np.minimum.at(root, left, lower)
        np.minimum.at(root, right, lower)
    linked = links > 0
    nodes = group["node"].to_numpy()
    return pd.DataFrame({"node": nodes[linked], "root": nodes[root[linked]], "links": links[linked]})


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, class_id, n_links.

    ``class_id`` is the smallest id among the documents that links connect;
    ``n_links`` counts the other documents with a similarity of 0.8 or more,
    copies and repeated rows included. A null or empty text links to nothing;
    a text shorter than five words is one shingle. Rows without an id take no
    part and have no row in the result.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    signed = materialize(rows.mapInPandas(_signed, "id long, set_key binary, minhash binary"), "minhash")
    known = signed.where("set_key is not null").groupBy("set_key")
    classes = known.agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.min("minhash").alias("minhash"))
    classes = materialize(classes.withColumn("node", F.xxhash64("set_key")), "classes")

    width = 4 * BAND_VALUES
    bands = F.array(*(F.xxhash64(F.lit(b), F.substring("minhash", width * b + 1, width)) for b in range(BANDS)))
    in_bands = classes.select("node", F.posexplode(bands).alias("band", "key"))
    buckets = in_bands.groupBy("key").agg(
        F.count("*").alias("n"), F.expr("bit_xor(node)").alias("members"), F.min("node").alias("least")
    )
    # Buckets with the same members give the same pairs: one of them is enough.
    distinct = buckets.where("n > 1").groupBy("n", "members", "least").agg(F.min("key").alias("key")).select("key", "n")
    shared = in_bands.join(distinct, "key").groupBy("node").agg(F.collect_list(F.struct("key", "n", "band")).alias("buckets"))
    candidates = materialize(shared.join(classes, "node"), "candidates")

    texts = rows.join(candidates.hint("shuffle_hash"), "id").select("text", "set_key", "node", "copies", "minhash", "buckets")
    schema = "node long, copies long, minhash binary, buckets array<struct<key:long,n:long,band:int>>, shingles binary"
    full = texts.mapInPandas(_with_sets, schema).dropDuplicates(["node"])
    in_buckets = full.select(
        "node", "copies", "minhash", "shingles",
        F.col("buckets.key").alias("keys"), F.col("buckets.band").alias("bands"), F.inline("buckets"),
    )
    blocks = F.ceil(F.col("n") / BLOCK)
    placed = in_buckets.withColumn("block", F.pmod("node", blocks)).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
    pairs = placed.withColumns({"i": F.least("block", "other"), "j": F.greatest("block", "other")}).drop("n", "other")

    least = least_matches()

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = []
        for group in whole_groups(batches, ["key", "i", "j"]):
            if len(group) > 1:
                found.append(links_within(group, least))
            if len(found) >= 500:
                yield pd.concat(found)
                found = []
        if found:
            yield pd.concat(found)

    sorted_pairs = pairs.repartition("key", "i", "j").sortWithinPartitions("key", "i", "j")
    links = materialize(sorted_pairs.mapInPandas(compare, "node long, root long, links long"), "class-links")
    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(links.select(F.col("node").alias("a"), F.col("root").alias("b")))
    named = components.join(classes.select("node", "id"), "node")
    least_ids = named.groupBy("component").agg(F.min("id").alias("class_id"))
    labels = named.join(least_ids, "component").select("node", "class_id")

    n_links = F.coalesce("links", F.lit(0)) + F.col("copies") - 1
    of_class = classes.join(counts, "node", "left").join(labels, "node", "left")
    of_class = of_class.select("set_key", F.coalesce("class_id", "id").alias("class_id"), n_links.alias("n_links"))
    out = signed.select("id", "set_key").join(materialize(of_class, "class-ids"), "set_key", "left")
    return out.select(
        F.col("id").alias("doc_id"), F.coalesce("class_id", "id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )
