"""The text operators on small tables with odd rows, against plain Python versions of what they do."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from trackscope.llm import chat, fingerprints, licenses, mixture, near_duplicates, neighbours, packing, quality, token_files, warc
from trackscope.llm.jobs import tokenizer_path
from trackscope.llm.storage import fresh_folder

# Columns beyond those an operator reads bear names that it uses inside.
SCHEMA = "doc_id long, text string, source string, id string, size int, key string, score double"


def made_up(words, seed):
    """Random words, made up for the tests."""
    rng = random.Random(seed)
    return " ".join(rng.choice("abcdefgh") * rng.randrange(1, 4) + str(rng.randrange(40)) for _ in range(words))


def odd_documents():
    """Empty, null, very long, repeated and nearly equal texts."""
    texts = [None, "", "one", "a b c d", "***", " \n\n  x", made_up(30_000, 1), made_up(200, 2)]
    near = made_up(120, 3).split()
    texts += [" ".join(near)] * 3 + [" ".join([*near[:i], "changed", *near[i + 1 :]]) for i in (5, 60, 61, 110)]
    texts += [made_up(n, 100 + n) for n in range(1, 40)]
    rows = [(i, t, [None, "b", "a", "c"][i % 4]) for i, t in enumerate(texts)]
    return [(*r, "x", 1, "k", 0.5) for r in [*rows, rows[-1]]]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(odd_documents(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def encode():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_path())
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_near_duplicates_equal_all_pairs(docs, empty):
    def shingles(text):
        words = re.findall(r"[a-z0-9\x80-\U0010ffff]+", (text or "").lower())
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else ({text} if text else set())

    rows = [(r[0], shingles(r[1])) for r in odd_documents()]
    links, root = Counter(), {i: i for i, _ in rows}
    for at, (i, a) in enumerate(rows):
        for j, b in rows[:at]:
            if a and len(a & b) / len(a | b or {0}) >= 0.8:
                links[i] += 1
                links[j] += 1
                one, other = sorted((root[i], root[j]))
                root = {k: one if v == other else v for k, v in root.items()}
    found = near_duplicates.near_duplicates(docs).collect()
    expected = Counter((i, root[i]) for i, _ in rows)
    assert Counter((r.doc_id, r.class_id) for r in found) == expected
    single = {i for i, n in Counter(i for i, _ in rows).items() if n == 1}
    assert {r.doc_id: r.n_links for r in found if r.doc_id in single} == {i: links[i] for i in single}
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_large_buckets_are_compared_in_blocks(spark, monkeypatch):
    base = made_up(150, 9).split()
    texts = [" ".join([*base[:i], f"new{i}", *base[i + 1 :]]) for i in range(0, 150, 3)]
    monkeypatch.setattr(near_duplicates, "BLOCK", 8)
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = near_duplicates.near_duplicates(table).collect()
    assert {r.class_id for r in rows} == {0}
    assert {r.n_links for r in rows} == {len(texts) - 1}


def test_bayesian_pruning_keeps_pairs_at_the_threshold():
    for n, least in near_duplicates.least_matches().items():
        missed = sum(math.comb(n, m) * 0.8**m * 0.2 ** (n - m) for m in range(least))
        assert 0 < least < 0.8 * n and missed < 1e-3


def test_nearest_equals_brute_force_on_a_small_table(spark):
    rng = np.random.default_rng(4)
    vectors = [rng.normal(size=8).round(3).tolist() for _ in range(90)]
    vectors[7] = vectors[8] = vectors[20] = vectors[21]
    rows = list(enumerate(vectors)) + [(100, None), (101, [0.0] * 8), (102, [float("nan")] * 8), (103, [1.0]), (104, [None] * 8), (20, vectors[20])]
    table = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<double>, node string")
    found = defaultdict(list)
    for r in neighbours.nearest(table, "id % 20 = 0", k=5).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, round(r.score, 9)))
    for q in range(0, 90, 20):
        scores = [(-float(np.dot(vectors[q], v)), i) for i, v in enumerate(vectors) if i != q]
        assert found[q] == [(i, round(-s, 9)) for s, i in sorted((round(s, 12), i) for s, i in scores)[:5]]
    assert set(found) == set(range(0, 90, 20))
    assert neighbours.nearest(table.limit(0), "true").count() == 0


def test_forest_finds_nine_of_ten_neighbours(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(3000, 24)) * rng.uniform(0.5, 2, (3000, 1))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = defaultdict(set)
    for r in neighbours.nearest(table, "id % 20 = 0").collect():
        found[r.query_id].add(r.vec_id)
    scores = vectors[::20] @ vectors.T
    scores[np.arange(len(scores)), np.arange(0, 3000, 20)] = -np.inf
    best = np.argsort(-scores, axis=1)[:, :20]
    assert np.mean([len(found[20 * i] & set(b.tolist())) / 20 for i, b in enumerate(best)]) >= 0.9


def test_mix_meets_every_target(docs, empty, monkeypatch):
    monkeypatch.setattr(mixture, "RANGE_ROWS", 4)
    rows = mixture.mix(docs).collect()
    sizes = Counter((r[0], r[2], len(re.findall(r"[^\x20\x09-\x0D]+", r[1] or ""))) for r in odd_documents())
    assert Counter((r.doc_id, r.source, r.size) for r in rows) == sizes
    by_source = defaultdict(list)
    for r in rows:
        by_source[r.source].append(r)
    total = sum(r.size for r in rows)
    for own in by_source.values():
        assert own[0].source_size == sum(r.size for r in own)
        assert own[0].target <= 2 * own[0].source_size and sum(r.taken for r in own) == math.floor(own[0].target + 1e-9)
        assert all(0 <= r.taken <= 2 * r.size for r in own)
    assert sum(own[0].target for own in by_source.values()) == pytest.approx(1.5 * total)
    assert Counter(mixture.mix(docs).collect()) == Counter(rows)
    assert mixture.mix(empty).count() == 0 == mixture.take_mix(empty).count()
    assert mixture.take_mix(docs).columns == docs.columns


def test_many_token_files_are_read_by_many_tasks(spark, docs, monkeypatch):
    monkeypatch.setattr(token_files, "SHARD_TOKENS", 500)
    folder = fresh_folder(spark, "token-test")
    files = token_files.write_token_files(docs, folder, tokenizer_path(), end_id=2)
    rows = token_files.read_token_files(files, folder)
    assert files.count() > 5
    assert rows.select(F.spark_partition_id()).distinct().count() > 3
    assert rows.count() == docs.count()


def test_token_files_hold_every_id(spark, docs, empty, encode):
    folder = fresh_folder(spark, "token-test")
    files = token_files.write_token_files(docs, folder, tokenizer_path(), end_id=2)
    found = token_files.read_token_files(files, folder).orderBy("start").collect()
    start = 0
    for row, r in zip(sorted(odd_documents(), key=lambda r: r[0]), found, strict=True):
        ids = [*encode(row[1]), 2]
        assert (r.doc_id, r.start, r.n_tokens, r.ids_crc32) == (row[0], start, len(ids), crc(ids))
        start += len(ids)
    none = token_files.write_token_files(empty, folder, tokenizer_path(), end_id=2)
    assert token_files.read_token_files(none, folder).count() == 0


def test_grammar_compresses_and_decodes_single_documents():
    texts = [np.array([1, 2, 3, 4] * n + [9], "<u4") for n in (50, 0, 7, 400)]
    packed = token_files.pack(np.arange(4), np.concatenate(texts), np.cumsum([0, *map(len, texts)]))
    file = token_files.TokenFile(packed)
    assert all((file.document(i) == t).all() for i, t in enumerate(texts))
    assert len(file._symbols) < sum(map(len, texts)) / 10


def test_packing_keeps_every_id_once(docs, empty, encode):
    rows = packing.pack_documents(docs, tokenizer_path(), end_id=1, size=64).collect()
    windows, pieces = defaultdict(list), defaultdict(list)
    for r in rows:
        windows[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id].append((r.start, r.length, r.ids_crc32, r.doc_tokens))
    for own in windows.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= 64
    for doc_id, text in {r[0]: r[1] for r in odd_documents()}.items():
        ids = [*encode(text), 1]
        got = sorted(set(pieces[doc_id]))
        assert all(c == crc(ids[s : s + n]) and t == len(ids) for s, n, c, t in got)
        assert {i for s, n, _, _ in got for i in range(s, s + n)} == set(range(len(ids)))
    assert len(windows) * 64 - sum(r.length for r in rows) <= 64 * docs.rdd.getNumPartitions()
    assert packing.pack_documents(empty, tokenizer_path(), end_id=1).count() == 0


def test_packer_evens_out_the_fill_levels():
    packer = packing.Packer(10)
    assert not list(packer.add(0, np.arange(4)))
    assert list(packer.levels) == [0, 0, 0, 0, 1, 0, 0, 0, 0, 0, 0]
    filled = list(packer.add(1, np.arange(6)))
    assert [len(p[3]) for p in filled[0]] == [4, 6] and not packer.levels.any()


def test_archives_give_pages_back(spark):
    long = "<p>" + "made-up page " * 20 + "é</p>"
    pages = [(3, "http://a/\r\nX: 1", long), (1, None, long), (2, "http://b/ü", "short"), (4, "c", "short"), (5, "d", None), (6, "e", "WARC/1.1\r\n\r\n" * 20)]
    table = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, digest string")
    warc.register(spark)
    folder = fresh_folder(spark, "warc-test")
    warc.page_records(table).coalesce(1).write.format("warc").mode("append").save(folder)
    found = {r.page_id: tuple(r)[1:] for r in warc.read_pages(spark, folder).collect()}
    for page_id, _, html in pages:
        data = (html or "").encode()
        revisit = page_id == 3
        assert found[page_id] == (len(data), hashlib.sha256(data).hexdigest(), "revisit" if revisit else "response", 1 if revisit else None)
    records = spark.read.format("warc").option("payload", "false").load(folder).where("record_type = 'revisit'")
    assert [(r.record_id, r.payload) for r in records.collect()] == [("<urn:page:3>", None)]
    warc.page_records(table.limit(0)).write.format("warc").mode("append").save(fresh_folder(spark, "none"))


def test_license_phrases_and_notices(spark, empty):
    texts = {
        1: "Released under the MIT License. UNDER THE-MIT license!",
        2: "Apache License, Version 2.0; cc by\nnc",
        3: "This is licensed under the GNU General Public License, version 3.",
        4: "license mit the under",
        5: None,
        6: "",
        7: "under the mit " * 3000 + "license",
        8: "cc by nc" + " cc by nc" * 2000,
        9: "é under the mité license",
    }
    table = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, words string")
    found = {r.doc_id: tuple(r)[1:] for r in licenses.scan_licenses(table).collect()}
    assert found[1] == (9, 2, 1, 5, "mit", "mit", 1.0)
    assert found[2][:5] == (8, 2, 0, 5, "apache-2,cc-by-nc")
    assert found[3][1:6] == (0, None, None, "", "gpl-3")
    assert found[4][1:] == found[5][1:] == found[6][1:] == (0, None, None, "", "", 0.0)
    assert found[7][:4] == (9001, 1, 8997, 8997) and found[8][:4] == (6003, 2001, 0, 6000) and found[9][1] == 0
    assert licenses.scan_licenses(empty).count() == 0


def test_gpl_notices_differ_by_version_and_name(spark):
    notice = "under the terms of the GNU {} Public License as published by the Free Software Foundation; either version {} of the License"
    kinds = [("General", 3), ("General", 2), ("Lesser General", 3), ("Lesser General", "2.1"), ("Library General", 2), ("Affero General", 3)]
    table = spark.createDataFrame([(i, notice.format(*k)) for i, k in enumerate(kinds)], "doc_id long, text string")
    assert {r.doc_id: r.labels for r in licenses.scan_licenses(table).collect()} == {0: "gpl-3"} | dict.fromkeys(range(1, 6), "")


def test_licences_that_begin_alike(spark):
    granted = "Permission is hereby granted, free of charge, to any person"
    texts = {
        "mit": f"{granted} obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction",
        "ofl-1": f"{granted} obtaining a copy of the Font Software, to use, study, copy, merge, embed, modify, redistribute, and sell modified copies",
        "bsl-1": f"{granted} or organization obtaining a copy of the software and accompanying documentation covered by this license (the \"Software\")",
        "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
        "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that",
        "": f"{granted} who asks, to copy this software and its documentation",
    }
    rows = list(texts.items())
    table = spark.createDataFrame(rows, "doc_id string, text string")
    assert {r.doc_id: r.labels for r in licenses.scan_licenses(table).collect()} == {label: label for label in texts}
    for label, text in rows:  # alone, each is labelled as among others
        assert licenses.scan_licenses(spark.createDataFrame([(label, text)], "doc_id string, text string")).first().labels == label


def test_license_scan_equals_trying_every_place(spark):
    rng = random.Random(12)
    patterns = [(label, p.split(), [p.split()]) for label, p in licenses.PHRASES] + [(n[0], n[1].split(), [k.split() for k in n[2:]]) for n in licenses.NOTICES]
    texts = []
    for _ in range(300):
        words = []
        for _ in range(rng.randrange(5)):
            part = list(rng.choice(patterns)[1])
            for _ in range(rng.randrange(4)):
                part[rng.randrange(len(part))] = rng.choice(["software", "license", "x", "version"])
            words += part[rng.choice([0, 0, 1]) :] + ["and"] * rng.randrange(2)
        texts.append(words)
    table = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    for r in licenses.scan_licenses(table).collect():
        words, base, every = texts[r.doc_id], [], [("", 0.0)]
        for number, (label, pattern, keys) in enumerate(patterns):
            places = [next(i for i in range(len(pattern)) if pattern[i : i + len(k)] == k) for k in keys]
            for start in range(len(words)):
                share = sum(a == b for a, b in zip(words[start:], pattern)) / len(pattern)
                if share >= 0.6 and all(words[start + at : start + at + len(k)] == k for at, k in zip(places, keys)):
                    every.append((label, share))
                    base += [(start, label)] if number < len(licenses.PHRASES) else []
        assert (r.n_base, r.first_word, r.last_word) == (len(base), min(base, default=[None])[0], max(base, default=[None])[0])
        assert r.labels == ",".join(sorted({x for x, _ in every} - {""})) and r.score == pytest.approx(max(s for _, s in every))


def test_fingerprints_estimate_generalised_jaccard():
    rng = random.Random(6)
    errors = []
    for _ in range(60):
        a = [f"w{rng.randrange(12)}" for _ in range(150)]
        b = a[: rng.randrange(150)]
        b += [f"w{rng.randrange(12)}" for _ in range(150 - len(b))]
        x, y = (Counter(zip(t, t[1:])) for t in (a, b))
        true = sum((x & y).values()) / sum((x | y).values())
        p, q = fingerprints.fingerprints([" ".join(a), " ".join(b)])
        errors.append(sum(p[i : i + 4] == q[i : i + 4] for i in range(0, len(p), 4)) / 64 - true)
    assert abs(np.mean(errors)) < 0.03 and np.std(errors) < 0.1


def test_fingerprint_columns(docs, empty):
    from pyspark.sql import functions as F

    rows = fingerprints.add_fingerprints(docs, {"text": "fingerprint"})
    by_text = defaultdict(set)
    for r in rows.collect():
        by_text[r.text or ""].add(r.fingerprint)
    assert all(len(f) == 1 for f in by_text.values()) and by_text[""] == {""} and len({*by_text["***"]} | {""}) == 2
    same = fingerprints.likeness(F.col("fingerprint"), F.col("fingerprint"))
    assert {r[0] for r in rows.select(same).collect()} == {1.0}
    assert fingerprints.add_fingerprints(empty, {"text": "fingerprint"}).count() == 0


def test_conversations_parse_back(spark):
    rng = random.Random(7)
    # Made up: pieces of control strings that a hostile text may hold.
    bits = ["<", "[", "\\", "s>", "/s>", "INST]", "<SYS>>", "</ROLE>>", "<ROLE x>>", " ", "\n", "[INST] ", " [/INST]", "</s>", "<<SYS>>"]
    roles = ["user", "assistant", "system", "tool >> x", "", None]
    rows = [(c, t, rng.choice(roles), "".join(rng.choices(bits, k=rng.randrange(8))) or None) for c in range(200) for t in range(3)]
    table = spark.createDataFrame([(*r, "x") for r in [*rows, rows[-1]]], "conv_id long, turn long, role string, text string, segment string")
    formatted = chat.format_conversations(table)
    from pyspark.sql import functions as F

    got = {r.conv_id: [tuple(t) for t in r.turns] for r in formatted.select("conv_id", chat.parse(F.col("formatted")).alias("turns")).collect()}
    for c in range(199):
        assert got[c] == [(r or "", t or "") for i, _, r, t in rows if i == c]
    assert len(got[199]) == 4
    loss = {r.conv_id: r.loss_sha256 for r in chat.read_back(formatted).collect()}
    for c in range(199):
        text = "".join(t or "" for i, _, r, t in rows if i == c and r == "assistant")
        assert loss[c] == hashlib.sha256(text.encode()).hexdigest()
    assert chat.format_conversations(table.limit(0)).count() == 0


def test_quality_on_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    net = quality.fitted(docs, labels)
    scored = quality.add_score(docs.join(labels, "doc_id").where(quality.is_held_out()), net).collect()
    right = [(r.score >= 0.3) == (r.quality == 1) for r in scored]
    assert len(right) > 40 and np.mean(right) > 0.9


def test_quality_scores_odd_rows(docs, empty, spark):
    few = quality.fit(["good text", "BAD!! BAD!!"], np.array([1, 0]), steps=3)
    rows = quality.add_score(docs, few, name="_score")
    assert rows.count() == docs.count() and all(0 <= r._score <= 1 for r in rows.collect())
    assert quality.add_score(empty, few).count() == 0
    unlabelled = quality.fitted(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert quality.score(unlabelled, [None, "x"]).tolist() == [0.5, 0.5]
