"""Stages of the corpus pipeline on rows whose ids do not tell them apart."""

from collections import Counter

import corpus_pipeline


def test_one_row_of_each_class_stays(spark):
    text = lambda name: " ".join(f"{name}{i}" for i in range(60))
    rows = [
        *[(1, text("repeated"))] * 3, (2, text("repeated")),
        *[(None, text("nameless"))] * 3,
        (5, text("copied")), (6, text("copied")), (6, text("unique")),
        (None, text("named")), (9, text("named") + " more"), (8, text("named")),
        (7, None), (7, ""),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = Counter(map(tuple, corpus_pipeline.one_of_each(spark, docs, "").collect()))
    expected = [(1, text("repeated")), (None, text("nameless")), (5, text("copied")), (6, text("unique")), (8, text("named")), (7, None), (7, "")]
    assert kept == Counter(expected)
