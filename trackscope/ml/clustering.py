"""Clustering of tracks on standardized audio features.

Pairwise measures compare blocks of rows with each other, each pair of blocks
in a group of its own, so memory stays bounded at any number of rows: all
blocks for the silhouette, near ones for density neighbourhoods. Only fitted
models, scalars and the boxes around blocks reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.ml.clustering import GaussianMixture
from pyspark.ml.feature import PCA, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from trackscope.config import FEATURES, SEED
from trackscope.operators.similar import into_cells
from trackscope.operators.sampling import random_key, stratified_sample
from trackscope.session import checkpoint_dir, materialize, ship_package

Z = tuple(f"z_{f}" for f in FEATURES)
BLOCK_ROWS = 2000  # about, of a block in pairwise comparisons
RESTARTS = 10
FIT_ROWS = 100_000  # that k-means is fitted on at most
MIXTURE_RESTARTS = 4
MIXTURE_ROWS = 5000  # of a partition at least, when mixtures are fitted


def cluster_frame(clean: DataFrame, budget: int | None = 10000, features: Sequence[str] = FEATURES) -> DataFrame:
    """Sampled rows complete in year and features, z-scored by their own mean and population std.

    Adds ``z_<feature>`` columns and a ``features`` vector; a constant
    feature gets scale 1.
    """
    table = stratified_sample(clean, budget) if budget else clean
    complete = table.dropna(subset=["year", *features])
    stats = complete.agg(*[F.avg(f).alias(f"_mu_{f}") for f in features], *[F.stddev_pop(f).alias(f"_sd_{f}") for f in features])
    joined = complete.crossJoin(F.broadcast(stats))
    z = {}
    for f in features:
        sd = F.when((F.col(f"_sd_{f}") == 0) | F.col(f"_sd_{f}").isNull(), F.lit(1.0)).otherwise(F.col(f"_sd_{f}"))
        z[f"z_{f}"] = (F.col(f) - F.col(f"_mu_{f}")) / sd
    scaled = joined.withColumns(z).drop(*stats.columns)
    return VectorAssembler(inputCols=[f"z_{f}" for f in features], outputCol="features").transform(scaled)


def _lloyd(x: np.ndarray, k: int, seed: int, max_iter: int) -> tuple[float, np.ndarray]:
    """Inertia and centres of one k-means fit from k-means++ starts, run until no row changes its cluster."""
    rng = np.random.default_rng([seed, k])
    centres = x[rng.integers(len(x))][None]
    nearest = ((x - centres[0]) ** 2).sum(axis=1)
    for _ in range(1, k):
        # Of a few candidates drawn by their squared distance, the one that helps most.
        total = nearest.sum()
        drawn = rng.choice(len(x), 2 + int(np.log(k)), p=nearest / total if total > 0 else None)
        closer = np.minimum(nearest, ((x[drawn, None] - x) ** 2).sum(axis=2))
        best = closer.sum(axis=1).argmin()
        centres, nearest = np.append(centres, x[drawn[best]][None], axis=0), closer[best]
    labels = None
    for _ in range(max_iter):
        squares = ((x[:, None] - centres) ** 2).sum(axis=2)
        new = squares.argmin(axis=1)
        if labels is not None and (new == labels).all():
            break
        labels = new
        for c in range(k):
            if (labels == c).any():
                centres[c] = x[labels == c].mean(axis=0)
            else:  # an empty cluster starts again at the row farthest from its centre
                centres[c] = x[squares.min(axis=1).argmax()]
    return float(((x[:, None] - centres) ** 2).sum(axis=2).min(axis=1).sum()), centres


def fit_kmeans(frame: DataFrame, ks: Sequence[int], restarts: int = RESTARTS, max_iter: int = 300, z_cols: Sequence[str] = Z) -> dict[int, np.ndarray]:
    """For each k the centres of the best of several fits, by inertia.

    Each fit is a task of its own and works on up to ``FIT_ROWS`` rows,
    which every task can hold; a larger frame is sampled for it.
    """
    spark = frame.sparkSession
    ship_package(spark)
    points = frame.select(*z_cols)
    share = min(1.0, FIT_ROWS / max(1, frame.count()))
    if share < 1:
        points = points.where(F.pmod(F.xxhash64(*z_cols), F.lit(1 << 30)) < int(share * (1 << 30)))
    data = spark.sparkContext.broadcast(points.toPandas().sort_values(list(z_cols)).to_numpy(float))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for job in (int(i) for batch in batches for i in batch["id"]):
            k = ks[job // restarts]
            inertia, centres = _lloyd(data.value, k, SEED + job % restarts, max_iter)
            yield pd.DataFrame({"k": [k], "inertia": [inertia], "centres": [centres.ravel().tolist()]})

    jobs = len(ks) * restarts
    fits = spark.range(0, jobs, 1, jobs).mapInPandas(run, "k int, inertia double, centres array<double>").collect()
    best = {k: min((f for f in fits if f.k == k), key=lambda f: (f.inertia, f.centres)) for k in ks}
    return {k: np.array(f.centres).reshape(k, -1) for k, f in best.items()}


def nearest_centre(centres: np.ndarray, z_cols: Sequence[str] = Z) -> Column:
    """A struct of the squared distance to the nearest centre and its number, for each row."""
    squares = [reduce(Column.__add__, [(F.col(z) - float(c)) * (F.col(z) - float(c)) for z, c in zip(z_cols, centre)]) for centre in centres]
    return F.array_min(F.array(*[F.struct(s.alias("square"), F.lit(i).alias("cluster")) for i, s in enumerate(squares)]))


def _distances(q: np.ndarray, x: np.ndarray, chunk: int = 128) -> np.ndarray:
    parts = [np.sqrt(((q[s : s + chunk, None, :] - x[None, :, :]) ** 2).sum(axis=2)) for s in range(0, len(q), chunk)]
    return np.concatenate(parts) if parts else np.zeros((0, len(x)))


def near_blocks(frame: DataFrame, within: float, key: str, z_cols: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """The rows with their ``_block`` of neighbours, and the ordered pairs of blocks that may hold rows ``within`` a distance.

    Blocks are cells of a tree over the points. A cell with more rows than a
    block should have, such as many equal ones, is several blocks.
    """
    ship_package(frame.sparkSession)
    n = frame.count()
    if not n:
        return frame.withColumn("_block", F.lit(0)), frame.sparkSession.createDataFrame([], "_rows int, _others int")
    points, _, boxes = into_cells(frame.select(F.col(key).alias("row_id"), F.array(*z_cols).alias("point")), n, BLOCK_ROWS)
    sizes = {r["cell"]: r["count"] for r in points.groupBy("cell").count().collect()}
    parts = np.array([-(-sizes[c] // BLOCK_ROWS) for c in boxes.cells.tolist()])
    first = np.cumsum(parts) - parts
    pairs = []
    for i in range(len(parts)):
        near = np.flatnonzero(boxes.gaps(boxes.low[i][None, None], boxes.high[i][None, None])[0] <= within)
        pairs += [(int(first[i] + a), int(first[j] + b)) for a in range(parts[i]) for j in near for b in range(parts[j])]
    cells = frame.sparkSession.createDataFrame(list(zip(boxes.cells.tolist(), first.tolist(), parts.tolist())), "cell int, first int, parts int")
    block = (F.col("first") + F.pmod(F.xxhash64("row_id"), "parts")).cast("int").alias("_block")
    blocks = points.join(F.broadcast(cells), "cell").select(F.col("row_id").alias(key), block)
    return frame.join(blocks, key), frame.sparkSession.createDataFrame(pairs, "_rows int, _others int")


def _between_near_blocks(blocks: DataFrame, pairs: DataFrame, compare: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """``compare(rows, others)`` for the given pairs of blocks; a task holds two blocks at a time."""
    rows = blocks.withColumnRenamed("_block", "_rows").join(F.broadcast(pairs), "_rows")
    others = blocks.select(F.col("_block").alias("_others"), *[F.col(c).alias(c) for c in blocks.columns if c != "_block"]).join(F.broadcast(pairs), "_others")
    pair = ["_rows", "_others"]
    return rows.groupBy(*pair).cogroup(others.groupBy(*pair)).applyInPandas(compare, schema)


def _between_blocks(frame: DataFrame, compare: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame], schema: str, key: str) -> DataFrame:
    """``compare(rows, others)`` for every ordered pair of blocks, a block with itself included.

    Every row meets every other one, so the work grows with the square of the
    rows; a task holds two blocks at a time.
    """
    ship_package(frame.sparkSession)
    blocks = -(-frame.count() // BLOCK_ROWS) or 1
    own = F.pmod(F.xxhash64(key), F.lit(blocks))
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<bigint>"))
    rows = frame.withColumn("_rows", own).withColumn("_others", every)
    # Renamed to their own names, the columns are not those of ``rows``, which Spark would call ambiguous.
    others = frame.select(own.alias("_others"), *[F.col(c).alias(c) for c in frame.columns]).withColumn("_rows", every)
    pair = ["_rows", "_others"]
    return rows.groupBy(*pair).cogroup(others.groupBy(*pair)).applyInPandas(compare, schema)


def silhouettes(frame: DataFrame, label_cols: Sequence[str], z_cols: Sequence[str] = Z, key: str = "line_no") -> dict[str, float | None]:
    """Mean Euclidean silhouette of each labelling; None with fewer than 2 labels.

    Distances are computed once for all labellings and summed per row and
    cluster. Rows alone in their cluster score 0.
    """
    names, z = list(label_cols), list(z_cols)

    def sums(rows: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        d = _distances(rows[z].to_numpy(dtype=float), others[z].to_numpy(dtype=float))
        out = []
        for name in names:
            labels, at = np.unique(others[name].to_numpy(), return_inverse=True)
            member = np.zeros((len(at), len(labels)))
            member[np.arange(len(at)), at] = 1.0
            own = np.repeat(rows[name].to_numpy(), len(labels))
            out.append(pd.DataFrame({
                "row": np.repeat(rows[key].to_numpy(), len(labels)), "labelling": name, "own": own == np.tile(labels, len(rows)),
                "label": np.tile(labels, len(rows)), "total": (d @ member).ravel(), "n": np.tile(member.sum(0), len(rows)),
            }))
        return pd.concat(out)

    parts = _between_blocks(frame.select(key, *z, *names), sums, "row bigint, labelling string, own boolean, label bigint, total double, n double", key)
    clusters = parts.groupBy("labelling", "row", "own", "label").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
    scored = clusters.groupBy("labelling", "row").agg(
        F.max(F.when(F.col("own"), F.col("n"))).alias("n"),
        F.max(F.when(F.col("own"), F.col("total") / F.greatest(F.col("n") - 1, F.lit(1)))).alias("a"),
        F.min(F.when(~F.col("own"), F.col("total") / F.col("n"))).alias("b"),
    )
    score = F.when(F.col("n") > 1, (F.col("b") - F.col("a")) / F.greatest("a", "b", F.lit(1e-300))).otherwise(0.0)
    means = scored.groupBy("labelling").agg(F.avg(F.when(F.col("b").isNotNull(), score)).alias("mean"))
    return {**dict.fromkeys(names), **{r["labelling"]: r["mean"] for r in means.collect()}}


def kmeans_sweep(frame: DataFrame, min_k: int = 2, max_k: int = 8, restarts: int = RESTARTS):
    """(rows of (k, inertia, silhouette, chosen), labelled frame, chosen k).

    The labelled frame carries one label column per k, so the silhouettes of
    all candidates come from one distance pass.
    """
    frame = frame.persist(StorageLevel.MEMORY_AND_DISK)
    fits = fit_kmeans(frame, range(min_k, max_k + 1), restarts)
    labelled = frame.withColumns({f"_near{k}": nearest_centre(centres) for k, centres in fits.items()})
    costs = labelled.agg(*[F.sum(f"_near{k}.square").alias(str(k)) for k in fits]).first()
    costs = {k: costs[str(k)] for k in fits}
    labelled = labelled.withColumns({f"k{k}": F.col(f"_near{k}.cluster") for k in fits}).drop(*[f"_near{k}" for k in fits])
    labelled = labelled.persist(StorageLevel.MEMORY_AND_DISK)
    sil = silhouettes(labelled, [f"k{k}" for k in costs])
    rows = [(k, costs[k], sil[f"k{k}"]) for k in costs]
    scored = [r for r in rows if r[2] is not None]
    chosen = min(scored, key=lambda r: (-r[2], r[1]))[0] if scored else None
    return [(k, c, s, k == chosen) for k, c, s in rows], labelled, chosen


def select_k(scores: DataFrame) -> DataFrame:
    """The candidate with the highest silhouette, then the lowest inertia; null silhouettes skipped."""
    return scores.where(F.col("silhouette").isNotNull()).orderBy(F.desc("silhouette"), "inertia", "k").limit(1)


def kmeans_labels(frame: DataFrame, k: int, restarts: int = RESTARTS) -> DataFrame:
    """The frame with ``cluster`` from the best k-means fit."""
    return frame.withColumn("cluster", nearest_centre(fit_kmeans(frame, [k], restarts)[k])["cluster"])


def gmm_labels(frame: DataFrame, k: int, max_iter: int = 200, tol: float = 1e-3, restarts: int = MIXTURE_RESTARTS) -> tuple[DataFrame, float]:
    """Full-covariance Gaussian mixture labels (highest posterior) and the log-likelihood, from the likeliest of several fits.

    The fits run one after another: each is many short jobs, which hold each
    other up when they run side by side. A small frame is few partitions, as
    every iteration starts a task for each.
    """
    rows = frame.select("features").coalesce(-(-frame.count() // MIXTURE_ROWS) or 1)
    fits = [GaussianMixture(k=k, seed=SEED + i, maxIter=max_iter, tol=tol, featuresCol="features", predictionCol="cluster").fit(rows) for i in range(restarts)]
    model = max(fits, key=lambda m: m.summary.logLikelihood)
    labelled = model.transform(frame).withColumn("cluster", F.col("cluster").cast("int")).drop("probability")
    return labelled, float(model.summary.logLikelihood)


def dbscan(frame: DataFrame, eps: float = 1.5, min_samples: int = 10, key: str = "line_no", z_cols: Sequence[str] = Z, max_rounds: int = 200) -> DataFrame:
    """Density-based labels: ``cluster`` 0..C-1 for clusters, -1 for noise (Ester et al. 1996).

    A point is core with at least ``min_samples`` points (itself included)
    within ``eps``. Clusters are connected components of the core points; a
    border point joins the lowest-numbered adjacent cluster. Only blocks that
    lie within ``eps`` of each other are compared, and each pair of them
    gives only as many links as connect what is connected in it.
    """
    z = list(z_cols)

    def near(rows: pd.DataFrame, others: pd.DataFrame) -> np.ndarray:
        return _distances(rows[z].to_numpy(dtype=float), others[z].to_numpy(dtype=float)) <= eps

    def neighbours(rows: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({key: rows[key], "n": near(rows, others).sum(axis=1)})

    def links(rows: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        others = others[others["core"]]
        close = near(rows, others)
        core = rows["core"].to_numpy(dtype=bool)
        none = len(others)
        group = np.arange(none)  # of each core point among the others: the first one that it is connected to
        while none and core.any():
            of_rows = np.where(close[core], group, none).min(axis=1)
            joined = np.minimum(group, np.where(close[core], of_rows[:, None], none).min(axis=0))
            if (joined == group).all():
                break
            group = joined
        at, to = np.nonzero(close)
        ends = np.unique(np.column_stack([at, group[to]]), axis=0)
        ids = others[key].to_numpy()
        src = np.concatenate([rows[key].to_numpy()[ends[:, 0]], ids])
        return pd.DataFrame({"src": src, "dst": np.concatenate([ids[ends[:, 1]], ids[group]])})

    points, pairs = near_blocks(frame.select(key, *z), eps, key, z)
    degrees = _between_near_blocks(points, pairs, neighbours, f"{key} bigint, n bigint").groupBy(key).agg((F.sum("n") >= min_samples).alias("core"))
    points = materialize(points.join(degrees, key), "density")
    edges = materialize(_between_near_blocks(points, pairs, links, "src bigint, dst bigint").where("src <> dst").distinct(), "density-links")
    cores = points.where("core").select(F.col(key).alias("id"))
    core_edges_df = edges.join(cores.withColumnRenamed("id", "src"), "src", "left_semi")
    components = connected_components(cores, core_edges_df, max_rounds)
    # Border points: non-core rows with a core neighbour take the lowest adjacent component.
    border = (
        edges.join(cores.withColumnRenamed("id", "src"), "src", "left_anti")
        .join(components.withColumnRenamed("id", "dst"), "dst")
        .groupBy("src")
        .agg(F.min("component").alias("component"))
        .withColumnRenamed("src", "id")
    )
    assigned = components.unionByName(border)
    numbers = assigned.select("component").distinct().withColumn(
        "cluster", (F.dense_rank().over(Window.orderBy("component")) - 1).cast("int")
    )
    labelled = assigned.join(numbers, "component").select(F.col("id").alias(key), "cluster")
    return frame.join(labelled, key, "left").withColumn("cluster", F.coalesce(F.col("cluster"), F.lit(-1)))


def connected_components(vertices: DataFrame, edges: DataFrame, max_rounds: int = 200) -> DataFrame:
    """(id, component) by min-label propagation; component = smallest id reachable.

    Lineage is cut with ``checkpoint`` every few rounds, in the shared
    checkpoint folder, so long chains survive executor loss. Raises if the
    labels do not settle within ``max_rounds``.
    """
    spark = vertices.sparkSession
    checkpoint_dir(spark)
    undirected = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()
    undirected = undirected.persist(StorageLevel.MEMORY_AND_DISK)
    labels = vertices.select("id", F.col("id").alias("component"))
    for round_no in range(1, max_rounds + 1):
        offers = undirected.join(labels.withColumnRenamed("id", "src"), "src").groupBy("dst").agg(F.min("component").alias("offer"))
        updated = labels.join(offers.withColumnRenamed("dst", "id"), "id", "left").select(
            "id", F.least(F.col("component"), F.coalesce(F.col("offer"), F.col("component"))).alias("component"), (F.col("offer") < F.col("component")).alias("_changed")
        )
        updated = updated.checkpoint() if round_no % 3 == 0 else updated.persist(StorageLevel.MEMORY_AND_DISK)
        changed = updated.where(F.col("_changed")).limit(1).count()
        labels = updated.drop("_changed")
        if changed == 0:
            return labels
    raise RuntimeError(f"connected components did not settle in {max_rounds} rounds")


def pca_projection(frame: DataFrame, k: int = 2) -> DataFrame:
    """Projections on the k largest-variance directions of the (already centred) standardized features."""
    model = PCA(k=k, inputCol="features", outputCol="_pcs").fit(frame)
    out = model.transform(frame).withColumn("_arr", vector_to_array("_pcs"))
    return out.withColumns({f"pc{i + 1}": F.col("_arr")[i] for i in range(k)}).drop("_pcs", "_arr")


def sample_rows(df: DataFrame, n: int, key: str = "line_no") -> DataFrame:
    """Up to n rows chosen by a seeded hash (a bounded top-n)."""
    # Another seed than that of the samples that rows may come from.
    return df.orderBy(random_key(key, SEED + 1), key).limit(n)


def profile(labelled: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Per cluster: mean of each feature in original units and the row count."""
    return labelled.groupBy("cluster").agg(*[F.avg(f).alias(f) for f in features], F.count(F.lit(1)).alias("track_count"))


def share_by_decade(labelled: DataFrame) -> DataFrame:
    """Count per (decade_label, cluster) and its share of the decade's rows."""
    counts = labelled.groupBy("decade_label", "cluster").agg(F.count(F.lit(1)).alias("track_count"))
    # One row per decade: bounded by the calendar.
    totals = counts.groupBy("decade_label").agg(F.sum("track_count").alias("_total"))
    return counts.join(F.broadcast(totals), "decade_label").select(
        "decade_label", "cluster", "track_count", (F.col("track_count") / F.col("_total")).alias("share")
    )
