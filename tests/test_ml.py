"""Model and clustering operators: splits, samples, silhouette, DBSCAN and TreeSHAP
against brute-force versions on small rows built here."""

import itertools
import math

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from trackscope.ml import clustering as cl
from trackscope.operators.sampling import stratified_sample


def test_stratified_quota(spark):
    rows = [(i, y) for i, y in enumerate([1] * 8 + [2] * 8 + [3])]
    out = stratified_sample(spark.createDataFrame(rows, "line_no bigint, year int"), 10)
    assert sorted(r[1] for r in out.groupBy("year").count().collect()) == [1, 3, 3]


def brute_silhouette(x, labels):
    d = np.sqrt(((x[:, None] - x[None]) ** 2).sum(-1))
    s = []
    for i in range(len(x)):
        own = labels == labels[i]
        if own.sum() == 1:
            s.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, labels == c].mean() for c in set(labels) if c != labels[i])
        s.append((b - a) / max(a, b))
    return float(np.mean(s))


def small_frame(spark, n=60, seed=1):
    rng = np.random.default_rng(seed)
    pts = np.vstack([rng.normal(0, 0.3, (n // 2, 9)), rng.normal(3, 0.3, (n - n // 2, 9))])
    pts[-1] = 10.0  # one far outlier
    labels = np.array([0] * (n // 2) + [1] * (n - n // 2 - 1) + [2])
    rows = [(i, int(l), *map(float, p)) for i, (l, p) in enumerate(zip(labels, pts))]
    schema = "line_no bigint, lab int, " + ", ".join(f"{z} double" for z in cl.Z)
    return spark.createDataFrame(rows, schema), pts, labels


@pytest.mark.parametrize("block_rows", [2000, 15])
def test_silhouette_brute_force(spark, monkeypatch, block_rows):
    monkeypatch.setattr(cl, "BLOCK_ROWS", block_rows)
    df, pts, labels = small_frame(spark)
    got = cl.silhouettes(df, ["lab"])["lab"]
    assert got == pytest.approx(brute_silhouette(pts, labels), rel=1e-9)
    one = df.withColumn("one", F.lit(0))
    assert cl.silhouettes(one, ["one"])["one"] is None


def brute_dbscan(x, eps, min_samples):
    d = np.sqrt(((x[:, None] - x[None]) ** 2).sum(-1))
    core = (d <= eps).sum(1) >= min_samples
    comp = -np.ones(len(x), dtype=int)
    c = 0
    for i in range(len(x)):
        if core[i] and comp[i] < 0:
            stack = [i]
            comp[i] = c
            while stack:
                j = stack.pop()
                for k in np.nonzero((d[j] <= eps) & core & (comp < 0))[0]:
                    comp[k] = c
                    stack.append(k)
            c += 1
    return core, comp, d


@pytest.mark.parametrize("block_rows", [2000, 15])
def test_dbscan_brute_force(spark, monkeypatch, block_rows):
    monkeypatch.setattr(cl, "BLOCK_ROWS", block_rows)
    df, pts, _ = small_frame(spark, 80, seed=5)
    got = {r.line_no: r.cluster for r in cl.dbscan(df, eps=1.5, min_samples=10).collect()}
    core, comp, d = brute_dbscan(pts, 1.5, 10)
    # Core points: same partition up to renumbering.
    pairs = {(comp[i], got[i]) for i in range(len(pts)) if core[i]}
    assert len({a for a, _ in pairs}) == len(pairs) == len({b for _, b in pairs})
    for i in range(len(pts)):
        if not core[i]:
            near = [got[j] for j in np.nonzero((d[i] <= 1.5) & core)[0]]
            assert got[i] == (min(near) if near else -1)


def brute_tree(x, y, w, rows, depth, min_rows):
    """The best split of the rows, tried one by one, and so on below it."""
    def error(i):
        return (w[i] * (y[i] - np.average(y[i], weights=w[i])) ** 2).sum()

    best = (1e-9, None)
    for f in range(x.shape[1]) if depth else ():
        values = np.unique(x[rows, f])
        for low, high in zip(values, values[1:]):
            left, right = rows[x[rows, f] <= low], rows[x[rows, f] > low]
            if min(len(left), len(right)) >= min_rows:
                drop = error(rows) - error(left) - error(right)
                if drop > best[0] + 1e-9:
                    best = (drop, (left, right))
    if best[1] is None:
        return {int(i): np.average(y[rows], weights=w[rows]) for i in rows}
    return {k: v for part in best[1] for k, v in brute_tree(x, y, w, part, depth - 1, min_rows).items()}


def test_kmeans_keeps_the_best_restart(spark):
    df, _, labels = small_frame(spark)
    got = {r.line_no: r.cluster for r in cl.kmeans_labels(df, 3, restarts=4).collect()}
    assert len({(labels[i], c) for i, c in got.items()}) == 3


def test_kmeans_settles_at_its_own_means(spark):
    rng = np.random.default_rng(11)
    pts = rng.normal(size=(300, 9)) + rng.integers(0, 4, (300, 1)) * 2
    frame = spark.createDataFrame([(i, *map(float, p)) for i, p in enumerate(pts)], "line_no bigint, " + ", ".join(f"{z} double" for z in cl.Z))
    rows, labelled, chosen = cl.kmeans_sweep(frame, 2, 5)
    found = {r.line_no: r for r in labelled.collect()}
    last = math.inf
    for k, inertia, _, is_chosen in rows:
        own = np.array([found[i][f"k{k}"] for i in range(len(pts))])
        centres = np.array([pts[own == c].mean(axis=0) for c in range(k)])
        squares = ((pts[:, None] - centres) ** 2).sum(axis=2)
        assert (squares.argmin(axis=1) == own).all()
        assert inertia == pytest.approx(squares.min(axis=1).sum()) and inertia < last
        last = inertia
        assert is_chosen == (k == chosen)


def test_dbscan_compares_near_blocks_only(spark, monkeypatch):
    monkeypatch.setattr(cl, "BLOCK_ROWS", 20)
    pts = np.repeat(np.arange(16) * 50.0, 40)[:, None] + np.random.default_rng(2).random((640, 9)) / 10
    pts[:100] = 0.0  # more equal points than fit a block
    frame = spark.createDataFrame([(i, *map(float, p)) for i, p in enumerate(pts)], "line_no bigint, " + ", ".join(f"{z} double" for z in cl.Z))
    blocks, pairs = cl.near_blocks(frame, 1.5, "line_no", cl.Z)
    n = blocks.select("_block").distinct().count()
    assert blocks.count() == 640 and n > 30 and pairs.count() < n * n / 4
    core, comp, _ = brute_dbscan(pts, 1.5, 10)
    got = {r.line_no: r.cluster for r in cl.dbscan(frame).collect()}
    assert core.all() and len({(comp[i], got[i]) for i in range(640)}) == len(set(comp)) == len(set(got.values()))


def test_mixture_likelihood_reaches_that_of_the_true_one(spark):
    rng = np.random.default_rng(3)
    truth = rng.integers(0, 2, 600)
    pts = rng.normal(size=(600, 2)) * np.where(truth, 0.5, 2)[:, None] + truth[:, None] * 4
    frame = VectorAssembler(inputCols=["a", "b"], outputCol="features").transform(
        spark.createDataFrame([(i, *map(float, p)) for i, p in enumerate(pts)], "line_no bigint, a double, b double")
    )
    labelled, likelihood = cl.gmm_labels(frame, 2)
    density = sum(0.5 * np.exp(-((pts - m) ** 2).sum(axis=1) / (2 * s * s)) / (2 * np.pi * s * s) for m, s in ((0, 2), (4, 0.5)))
    assert likelihood > np.log(density).sum() * (1.01 if np.log(density).sum() < 0 else 0.99)
    own = np.array([r.cluster for r in labelled.orderBy("line_no").collect()])
    assert max((own == truth).mean(), (own != truth).mean()) > 0.95
