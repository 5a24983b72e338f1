"""Approximate nearest neighbours by largest inner product, with a forest of random-projection trees.

The forest is fitted on a bounded sample of vectors; every vector is then put
into one leaf of each tree. A query walks all trees at once through one
priority queue, ordered by how far it lies on the wrong side of the splits
on the way, until the leaves reached hold enough vectors. Within those
leaves, all inner products are computed in double precision. Vectors without structure, such as random ones
of many dimensions, need about half of all rows to be seen for a recall of
0.9; a smaller ``share`` is enough for clustered ones.

Vectors are lengthened by one component that gives all the same norm, so that
the largest inner product is the smallest angle. Equal vectors are searched
once. Large leaves are dealt out in blocks.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackscope.session import materialize, ship_package

NEAREST = 20
TREES = 8
LEAF_ROWS = 200
SAMPLE_ROWS = 20_000
SEARCHED_SHARE = 0.9  # of all rows, summed over the trees, in the leaves that a query reaches
GROUPS = 8  # of neighbouring leaves of a tree, searched together
BLOCK_ROWS = 16_384


@dataclass(frozen=True)
class Forest:
    """Balanced trees of equal depth; a tree's node k has the children 2k + 1 and 2k + 2."""

    directions: np.ndarray  # tree, node, component
    middles: np.ndarray  # tree, node
    depth: int

    @classmethod
    def fit(cls, sample: np.ndarray, trees: int = TREES, leaf_rows: int = LEAF_ROWS, seed: int = 3) -> Forest:
        rng = np.random.default_rng(seed)
        depth = max(0, int(np.ceil(np.log2(max(len(sample), 1) / leaf_rows))))
        directions = np.zeros((trees, 2**depth - 1, sample.shape[1]), np.float32)
        middles = np.zeros((trees, 2**depth - 1), np.float32)
        for t in range(trees):
            rows = [np.arange(len(sample))]
            for node in range(2**depth - 1):
                here = rows[node]
                a, b = rng.integers(0, len(here), (2, 12)) if len(here) else (np.zeros(0, int),) * 2
                way = sample[here[a]].mean(0) - sample[here[b]].mean(0) if len(here) else np.zeros(sample.shape[1])
                if not way.any():
                    way = rng.normal(size=sample.shape[1])
                way = (way / np.linalg.norm(way)).astype(np.float32)
                along = sample[here] @ way
                middle = np.median(along) if len(here) else 0.0
                directions[t, node], middles[t, node] = way, middle
                rows += [here[along <= middle], here[along > middle]]
        return cls(directions, middles, depth)

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree (row, tree)."""
        out = np.zeros((len(vectors), len(self.middles)), np.int64)
        for t in range(len(self.middles)):
            node = out[:, t]
            for _ in range(self.depth):
                right = np.einsum("ij,ij->i", vectors, self.directions[t, node]) > self.middles[t, node]
                node[:] = 2 * node + 1 + right
        return out - (2**self.depth - 1)

    def reach(self, queries: np.ndarray, n: int) -> Iterator[list[tuple[int, int]]]:
        """For each query, the n leaves (tree, leaf) nearest to it over all trees."""
        inner, trees = 2**self.depth - 1, len(self.middles)
        for at in range(0, len(queries), 64):
            aside = np.einsum("qc,tnc->qtn", queries[at : at + 64], self.directions, optimize=True) - self.middles
            for own in aside.reshape(len(aside), trees, inner):
                sides = own.tolist()
                queue = [(0.0, t, 0) for t in range(trees)]
                found: list[tuple[int, int]] = []
                while queue and len(found) < n:
                    far, t, node = heapq.heappop(queue)
                    side = sides[t]
                    while node < inner:
                        x = side[node]
                        near = 2 * node + 1 + (x > 0)
                        heapq.heappush(queue, (max(far, abs(x)), t, 4 * node + 3 - near))
                        node = near
                    found.append((t, node - inner))
                yield found


def _lengthened(vectors: np.ndarray, norm: float) -> np.ndarray:
    """Vectors with one more component, after which all have the given norm."""
    rest = np.sqrt(np.maximum(norm**2 - (vectors**2).sum(1), 0))
    return np.column_stack([vectors, rest]).astype(np.float32)


def _best(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of each row's k largest scores; ties at the edge are all kept."""
    if scores.shape[1] <= k:
        return np.nonzero(np.ones(scores.shape, bool))
    edge = np.partition(scores, scores.shape[1] - k, axis=1)[:, -k]
    return np.nonzero(scores >= edge[:, None])


def _search(batches: Iterator[pd.DataFrame], k: int) -> Iterator[pd.DataFrame]:
    """Rows sorted by group, a group's vectors before its queries: each query's best vectors in its leaves."""
    group, parts, leaves = None, [], {}
    for batch in batches:
        for key, rows in batch.groupby(["tree", "part", "block"], sort=False):
            if key != group:
                group, parts, leaves = key, [], {}
            stored = rows[rows["wanted"].isna()]
            if len(stored):
                parts.append((stored["leaf"].to_numpy(), stored["node"].to_numpy(), np.stack(stored["vector"]).astype(np.float64)))
                leaves = {}
            asked = rows[rows["wanted"].notna()]
            if not len(asked) or not parts:
                continue
            if not leaves:
                leaf, node, vectors = (np.concatenate(x) for x in zip(*parts, strict=True))
                leaves = {i: (node[leaf == i], vectors[leaf == i]) for i in np.unique(leaf).tolist()}
            queries, names = np.stack(asked["vector"]).astype(np.float64), asked["node"].to_numpy()
            sizes = asked["wanted"].map(len).to_numpy()
            who, wanted = np.repeat(np.arange(len(asked)), sizes), np.concatenate(asked["wanted"].tolist())
            found = []
            for i, (node, vectors) in leaves.items():
                own = who[wanted == i]
                if len(own):
                    scores = queries[own] @ vectors.T
                    a, b = _best(scores, k)
                    found.append(pd.DataFrame({"query": names[own[a]], "node": node[b], "score": scores[a, b]}))
            if found:
                out = pd.concat(found)
                yield out[out.groupby("query")["score"].rank(method="min", ascending=False) <= k]


def nearest(vectors: DataFrame, is_query: str, k: int = NEAREST, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The k nearest other vectors found for each query row: query_id, rank, vec_id, score.

    ``is_query`` is a condition on the column ``id``. Ties go to the smaller
    id. Null or zero vectors, those that hold null or a value that is not
    finite, those of another length than most, and rows without an id take
    no part. Tables of up to 200 vectors are searched exactly.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    schema = "query_id long, rank int, vec_id long, score double"
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")).where("id is not null")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(finite & F.exists("vector", lambda x: x != 0))
    length = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if length is None:
        return spark.createDataFrame([], schema)
    rows = rows.where(F.size("vector") == length["n"]).distinct()

    # Of equal vectors, only the smallest k + 1 ids can be among a query's k nearest.
    first = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    kept = rows.withColumn("n", first).where(F.col("n") <= k + 1)
    nodes = kept.groupBy("vector").agg(F.min("id").alias("node"), F.collect_list("id").alias("ids"))
    nodes = materialize(nodes, "vectors")
    asking = materialize(rows.where(F.expr(is_query)).join(nodes, "vector").select(F.col("id").alias("query_id"), "node"), "queries")

    squares = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x)
    norm, n = nodes.agg(F.sqrt(F.max(squares)), F.count("*")).first()
    sample = nodes.select("vector", F.xxhash64("node").alias("at")).orderBy("at").limit(SAMPLE_ROWS).toPandas()
    forest = Forest.fit(_lengthened(np.stack(sample["vector"]).astype(np.float64), norm))
    shared = spark.sparkContext.broadcast(forest)
    per_part = max(1, 2**forest.depth // GROUPS)
    blocks = -(-n // (GROUPS * BLOCK_ROWS))
    reached = max(TREES, round(SEARCHED_SHARE * 2**forest.depth))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 2000):
                part = batch.iloc[at : at + 2000]
                leaves = shared.value.leaves(_lengthened(np.stack(part["vector"]).astype(np.float64), norm))
                for t in range(TREES):
                    yield part.assign(tree=t, leaf=leaves[:, t], part=leaves[:, t] // per_part, block=part["node"] % blocks, wanted=None)

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at : at + 500]
                own = np.stack(part["vector"]).astype(np.float64)
                own = np.column_stack([own * (norm / np.linalg.norm(own, axis=1))[:, None], np.zeros(len(own))]).astype(np.float32)
                out = []
                for (node, vector), found in zip(part[["node", "vector"]].itertuples(index=False), shared.value.reach(own, reached), strict=True):
                    by_part: dict[tuple[int, int], list[int]] = {}
                    for t, leaf in found:
                        by_part.setdefault((t, leaf // per_part), []).append(leaf)
                    out += [(node, vector, t, -1, p, b, leaves) for (t, p), leaves in by_part.items() for b in range(blocks)]
                yield pd.DataFrame(out, columns=["node", "vector", "tree", "leaf", "part", "block", "wanted"])

    kind = dict(nodes.dtypes)["vector"]
    columns = f"node long, vector {kind}, tree int, leaf int, part int, block int, wanted array<int>"
    plain = nodes.select("node", "vector")
    stored = plain.repartition("node").mapInPandas(place, columns)
    asked = plain.join(asking.select("node").distinct(), "node").mapInPandas(ask, columns)
    together = stored.unionByName(asked).repartition("tree", "part", "block")
    ordered = together.sortWithinPartitions("tree", "part", "block", F.col("wanted").isNotNull())
    found = ordered.mapInPandas(lambda batches: _search(batches, k + 1), "query long, node long, score double")

    best = found.groupBy("query", "node").agg(F.max("score").alias("score"))
    by_score = F.rank().over(Window.partitionBy("query").orderBy(F.desc("score")))
    best = materialize(best.withColumn("n", by_score).where(F.col("n") <= k + 1).drop("n"), "nearest")
    near = best.join(nodes.select("node", "ids"), "node").select(F.col("query").alias("node"), F.explode("ids").alias("vec_id"), "score")
    pairs = asking.join(near, "node").where("query_id <> vec_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return pairs.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
