"""Whitened vectors, periodic runs, repeated passages and the order, storage and mixing of documents, against plain Python."""

import gzip
import random
from collections import Counter

import numpy as np
import pytest

from trackscope.llm import mixture, repeats, runs, successors, warc, whitening

# Columns beyond those an operator reads bear names that it uses inside.
DOCS = "doc_id long, text string, shard string, runs int, bucket int"


def table(spark, texts):
    return spark.createDataFrame([(i, t, "x", 1, 2) for i, t in texts], DOCS).repartition(3)


def brute_runs(words):
    """All runs, by comparing every word with the one a period before."""
    found = []
    for p in range(1, len(words) // 4 + 1):
        i = p
        while i < len(words):
            j = i
            while j < len(words) and words[j] == words[j - p]:
                j += 1
            start, length = i - p, j - i + p
            shorter = any(all(words[k] == words[k - q] for k in range(start + q, start + length)) for q in range(1, p))
            if length >= max(6, 4 * p) and not shorter:
                found.append((start, length, p))
            i = max(j, i + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def looping_texts():
    """Texts made up for the test, of words that repeat in many ways."""
    rng = random.Random(1)
    texts = [None, "", " \n ", "one", "a " * 5, "a\ta\na a  a a", "é é é é é é é", "b a " * 9 + "b", "x " * 40_000, "long" * 50_000]
    for _ in range(150):
        words = []
        while len(words) < rng.randrange(80):
            words += [rng.choice("abc") for _ in range(rng.randrange(1, 9))] * rng.randrange(1, 7)
        texts.append(" ".join(words))
    return list(enumerate(texts)) + [(None, "a a a a a a"), (7, "b a " * 9 + "b")]


def test_runs_equal_brute_force(spark):
    texts = looping_texts()
    found = runs.add_runs(table(spark, texts)).collect()
    assert len(found) == len(texts)
    for row in found:
        words = (row.text or "").split()
        if len(words) > 1000:
            assert ([tuple(r) for r in row.runs], row.collapsed) == ([(0, 40_000, 1)], "x")
            continue
        expected = brute_runs(words)
        gone = {k for start, length, p in expected for k in range(start + p, start + length)}
        assert [tuple(r) for r in row.runs] == expected
        assert row.collapsed == " ".join(w for k, w in enumerate(words) if k not in gone)
    assert runs.describe_runs(table(spark, texts).limit(0)).count() == 0


def repeating_texts():
    """Texts made up for the test, that share passages in part, and copies."""
    rng = random.Random(2)
    passages = ["".join(rng.choice("abcdefgh é") for _ in range(n)) for n in (49, 50, 51, 90, 300, 2000)] + ["=" * 130, "ab " * 50]
    texts = [None, "", "short", passages[1], passages[1], "=" * 3000]
    for _ in range(120):
        parts = [rng.choice(passages)[rng.randrange(9) :] if rng.random() < 0.6 else "".join(rng.choice("stuvwxyz") for _ in range(40)) for _ in range(rng.randrange(6))]
        texts.append("".join(parts))
    texts.append("".join(rng.choice("abcdefgh ") for _ in range(400_000)) + passages[4])
    return list(enumerate(texts)) + [(9, passages[5]), (9, passages[5]), (None, passages[5] + "end"), (None, passages[3])]


@pytest.mark.parametrize("size", [1 << 12, 1 << 23])
def test_repeats_equal_brute_force(spark, monkeypatch, size):
    monkeypatch.setattr(repeats, "SHARD_BYTES", size)
    monkeypatch.setattr(repeats, "BUCKET_BYTES", 2 * size)
    texts = [(i, (t or "").encode()) for i, t in repeating_texts()]
    first = {}
    for doc_id, text in texts:
        doc_id = float("inf") if doc_id is None else doc_id
        for k in range(len(text) - 49):
            first[text[k : k + 50]] = min(first.get(text[k : k + 50], doc_id), doc_id)
    expected = []
    for doc_id, text in texts:
        gone = bytearray(len(text))
        for k in range(len(text) - 49):
            if first[text[k : k + 50]] < (float("inf") if doc_id is None else doc_id):
                gone[k : k + 50] = b"\1" * 50
        edges = np.flatnonzero(np.diff(np.frombuffer(bytes(gone), np.int8), prepend=0, append=0)).tolist()
        spans = [(a, b - a) for a, b in zip(edges[::2], edges[1::2])]
        expected.append((str(doc_id), len(text), spans, bytes(c for c, g in zip(text, gone) if not g)))
    found = repeats.remove_repeats(table(spark, repeating_texts())).collect()
    assert sorted((str(r.doc_id), r.n_bytes, [tuple(s) for s in r.spans], bytes(r.kept)) for r in found) == sorted(expected)
    assert repeats.describe_kept(table(spark, []).limit(0)).count() == 0


def test_common_grams_change_no_result():
    """Samples that avoid common grams still cover every stretch once."""
    data = np.frombuffer(b"the same old words again and again, " * 40 + bytes(66), np.uint8)
    bounds = np.array([0, 500, 520, len(data) - 66])
    for common in (np.zeros(0, np.uint64), np.unique(repeats._grams(data))[::3]):
        start, count, back, _ = repeats._samples(data, bounds, common)
        covered = np.sort(np.concatenate([np.arange(a, a + n) for a, n in zip(start, count)]))
        assert covered.tolist() == [*range(451), *range(520, bounds[-1] - 49)]
        assert ((back >= count - 1) & (back < repeats.REACH)).all()


def test_whitened_vectors(spark):
    rng = np.random.default_rng(3)
    good = [(i % 190, v.tolist()) for i, v in enumerate(rng.normal(size=(200, 5)) @ rng.normal(size=(5, 5)))]
    odd = [(900, None), (901, []), (902, [1.0, None, 1.0, 1.0, 1.0]), (903, [float("nan")] * 5), (904, [float("inf")] * 5), (905, [1.0] * 4)]
    made = spark.createDataFrame([(i, v, 1, "x") for i, v in good + odd], "vec_id long, embedding array<double>, component int, vector string")
    rows = whitening.whiten(made, most=3).toPandas()
    x = np.floor(64 * np.array([v for _, v in good])).astype(np.int64) + 1_000_000
    n, centred = len(x), x - x.sum(axis=0) / len(x)
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    assert len(rows) == 3 * n and set(rows["n"]) == {n} and rows["identity_error"].max() < 1e-9
    assert sorted(set(rows["deviation"])) == sorted(set(((n * x - x.sum(axis=0)) ** 2).sum(axis=1).tolist()))
    for k in (1, 2, 3):
        one = rows[rows["component"] == k]
        assert np.allclose(one["explained"], values[-k] / values.sum())
        expected = centred @ vectors[:, -k] / np.sqrt(values[-k])
        assert np.allclose(np.sort(np.abs(one["whitened"])), np.sort(np.abs(expected)))


def test_whitening_without_spread_and_with_large_values(spark):
    def rows(vectors):
        return whitening.whiten(spark.createDataFrame([(i, v) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")).collect()

    assert rows([]) == [] and rows([None]) == [] and rows([[1.0, 2.0]] * 3) == []
    flat = rows([[1.0, 2.0], [3.0, 2.0]])
    assert {(r.component, round(abs(r.whitened), 9), r.deviation) for r in flat} == {(1, 1.0, 128**2)}
    huge = rows([[1e12, 0.0], [0.0, 5.0], [3.0, 1.0]])
    assert all(r.deviation is None for r in huge) and max(r.identity_error for r in huge) < 1e-4


def test_every_document_meets_the_next(spark):
    rng = random.Random(9)
    ids = [rng.randrange(1000) for _ in range(900)] + [10**12, -5]  # far-off ids, and some more than once
    texts = sorted((i, f"t{k}") for k, i in enumerate(ids))
    rows = successors.with_next(spark.createDataFrame(texts, "doc_id long, text string").repartition(4)).collect()
    own = {r.text: r.next_text for r in rows if not r.copy}
    assert own == {text: texts[(k + 1) % len(texts)][1] for k, (_, text) in enumerate(texts)}
    assert max(Counter(r.range for r in rows).values()) < 600
    single = successors.with_next(spark.createDataFrame([(3, "a")], "doc_id long, text string")).where("not copy").first()
    assert single.next_text == "a"


def test_archives_skip_payloads_they_are_not_asked_for(spark, tmp_path):
    rows = [(i, f"http://x/{i}", ("page %d " % i) * (1 if i % 3 else 200_000)) for i in range(40)]
    warc.register(spark)
    folder = str(tmp_path / "archive")
    warc.page_records(spark.createDataFrame(rows, "page_id long, url string, html string")).coalesce(1).write.format("warc").mode("append").save(folder)
    path = next((tmp_path / "archive").glob("*.warc.gz"))
    assert gzip.open(path).read().count(b"WARC/1.1") == 40  # any tool can unpack it
    found = {r.record_id: bytes(r.payload).decode() for r in spark.read.format("warc").load(folder).collect()}
    assert found == {f"<urn:page:{i}>": text for i, _, text in rows}

    reader = warc.WarcReader(folder, payload=True)
    reader.wanted = [("warc-record-id", frozenset(["<urn:page:1>"]))]
    unpacked = []
    original = warc._Member.read
    warc._Member.read = lambda self, n: unpacked.append(original(self, n)) or unpacked[-1]
    try:
        batches = list(reader.read(reader.partitions()[0]))
    finally:
        warc._Member.read = original
    assert batches[0].to_pylist()[0]["payload"] == b"page 1 "
    assert sum(map(len, unpacked)) < 40 * 10_000 < sum(len(t) for _, _, t in rows) / 10
    # The same records without stated lengths are read through.
    plain = tmp_path / "plain"
    plain.mkdir()
    (plain / "a.warc.gz").write_bytes(gzip.compress(gzip.open(path).read()))
    again = spark.read.format("warc").load(str(plain)).collect()
    assert {r.record_id: bytes(r.payload).decode() for r in again} == found


def test_mix_tells_rows_without_ids_apart(spark):
    rows = [(None, f"word {i} " + "more " * 8, "ab"[i % 2], 1, 2, 3) for i in range(1000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, _epochs int, cut int, key int")
    taken = mixture.take_mix(docs)
    assert taken.columns == docs.columns
    assert abs(taken.count() - 1500) <= 2
    # Weights 3 and 1: the first source is full at twice its size, the other gets what is left.
    counts = {r.source: r["count"] for r in taken.groupBy("source").count().collect()}
    assert abs(counts["a"] - 1000) <= 1 and abs(counts["b"] - 500) <= 1
    thirds = spark.createDataFrame([(i, "w " * 10, "abc"[i % 3]) for i in range(900)], "doc_id long, text string, source string")
    words = {r.source: r.taken for r in mixture.mix(thirds).groupBy("source").sum("taken").toDF("source", "taken").collect()}
    assert words == {"a": 6000, "b": 2500, "c": 5000}
