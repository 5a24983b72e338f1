"""Licence notices in whole texts, found through a positional index of telling words.

The index holds the words of every phrase and notice with their places, and
how many of these texts hold each word. Of a document only the patterns stay
open whose mandatory key phrases it has all words for. The most telling of
these words are looked up in it: their places, less those in the notice, must
agree on where the notice begins. There the key phrases and the share of all
words that agree are checked. What one document is labelled never depends on
others.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Phrases that name a licence wherever their words stand one after the other.
PHRASES = (
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
)
# Opening sentences of public licences and their notices: label, words, mandatory key phrases.
NOTICES = (
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction", "copy of this software and associated documentation files"),
    ("bsl-1", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation covered by this license", "accompanying documentation covered by this license"),
    ("ofl-1", "permission is hereby granted free of charge to any person obtaining a copy of the font software to use study copy merge embed modify redistribute and sell", "copy of the font software"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", "for any purpose with or without fee is hereby granted"),
    ("isc", "permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted", "for any purpose with or without fee is hereby granted"),
    ("apache-2", "licensed under the apache license version 2 0", "apache license version 2"),
    ("gpl-3", "licensed under the gnu general public license version 3", "gnu general public license version 3"),
    ("gpl-3", "gnu general public license as published by the free software foundation either version 3", "gnu general public license", "version 3"),
    ("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "redistribution and use in source and binary forms"),
    ("mpl-2", "subject to the terms of the mozilla public license v 2 0", "mozilla public license v 2"),
)
LOOKED_UP = 3  # telling words of each open pattern
LEAST_SHARE = 0.6


@dataclass(frozen=True)
class Pattern:
    label: str
    words: tuple[str, ...]
    keys: tuple[tuple[int, tuple[str, ...]], ...]  # phrases that must stand in their places; all words for a base phrase
    telling: tuple[int, ...]  # places of the key phrases' words, those in the fewest patterns first


def words_of(text: Column) -> Column:
    """The words of a whole text, A-Z in lower case; none for a null text."""
    lower = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.regexp_extract_all(lower, F.lit(WORD), F.lit(0))


def index() -> list[Pattern]:
    """The phrases, then the notices, with the places of their telling words."""
    texts = [(label, phrase, phrase) for label, phrase in PHRASES] + list(NOTICES)
    holding = Counter(w for text in {t[1] for t in texts} for w in set(text.split()))
    out = []
    for label, text, *phrases in texts:
        words = tuple(text.split())
        keys = [tuple(p.split()) for p in phrases]
        keys = [(next(i for i in range(len(words)) if words[i : i + len(k)] == k), k) for k in keys]
        places = sorted({at + i for at, k in keys for i in range(len(k))}, key=lambda i: (holding[words[i]], i))
        out.append(Pattern(label, words, tuple(keys), tuple(places)))
    return out


def _constant(patterns: list[Pattern]) -> Column:
    """The patterns as one constant array."""
    strings = lambda words: F.array(*map(F.lit, words))
    rows = [
        F.struct(
            F.lit(number).alias("number"), F.lit(p.label).alias("label"), strings(p.words).alias("words"),
            strings(sorted({p.words[i] for i in p.telling})).alias("needed"),
            F.array(*(F.struct(F.lit(at).alias("at"), strings(k).alias("words")) for at, k in p.keys)).alias("keys"),
            F.array(*(F.struct(F.lit(i).alias("at"), F.lit(p.words[i]).alias("word")) for i in p.telling[:LOOKED_UP])).alias("telling"),
        )
        for number, p in enumerate(patterns)
    ]
    return F.array(*rows)


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score.

    ``n_base`` counts every place where a phrase stands, ``first_word`` and
    ``last_word`` are the smallest and largest of their first words (null
    without any). ``labels`` adds those of notices whose key phrases stand
    there whole and that agree in 60 % of their words. ``score`` is the best
    share of agreeing words, 1 for a phrase and 0 for none. Null and empty
    texts have no words; repeated rows and null ids stay as they are.
    """
    known = index()
    patterns = _constant(known)
    vocabulary = F.array(*map(F.lit, sorted({p.words[i] for p in known for i in p.telling})))
    rows = docs.select(F.col(id_col).alias("doc_id"), words_of(F.col(text_col)).alias("words"))
    rows = rows.select("doc_id", "words", F.size("words").cast("long").alias("n_words"), F.array_intersect("words", vocabulary).alias("held"))
    has_all = lambda p: F.size(F.array_except(p["needed"], "held")) == 0
    rows = rows.select("doc_id", "words", "n_words", F.when(F.size("held") > 0, F.filter(patterns, has_all)).alias("open"))

    # Where the most telling word of an open pattern stands, the pattern may begin.
    first = F.transform("open", lambda p: p["telling"][0]["word"])
    seen = F.transform("words", lambda w, i: F.when(F.array_contains("first", w), i))
    rows = rows.select("doc_id", "words", "n_words", "open", first.alias("first"))
    rows = rows.select("doc_id", "words", "n_words", "open", F.when(F.size("first") > 0, F.array_compact(seen)).alias("seen"))

    def begins(p: Column) -> Column:
        places = F.filter("seen", lambda i: (F.get("words", i) == p["telling"][0]["word"]) & (i >= p["telling"][0]["at"]))
        starts = F.transform(places, lambda i: i - p["telling"][0]["at"])
        agreed = F.filter(starts, lambda start: F.forall(p["telling"], lambda t: F.get("words", start + t["at"]).eqNullSafe(t["word"])))
        return F.transform(agreed, lambda start: F.struct(p.alias("p"), start.alias("start")))

    rows = rows.select("doc_id", "words", "n_words", F.flatten(F.transform("open", begins)).alias("candidates"))

    def checked(c: Column) -> Column:
        p, start = c["p"], c["start"]
        keys = F.forall(p["keys"], lambda k: F.slice("words", start + k["at"] + 1, F.size(k["words"])) == k["words"])
        agree = F.zip_with(F.slice("words", start + 1, F.size(p["words"])), p["words"], lambda a, b: a.eqNullSafe(b))
        share = F.size(F.filter(agree, lambda x: x)) / F.size(p["words"])
        base = p["number"] < len(PHRASES)
        return F.when(keys, F.struct(base.alias("base"), start.cast("long").alias("start"), p["label"].alias("label"), share.alias("share")))

    none = F.array().cast("array<struct<base: boolean, start: long, label: string, share: double>>")
    found = F.coalesce(F.filter(F.array_compact(F.transform("candidates", checked)), lambda x: x["share"] >= LEAST_SHARE), none)
    rows = rows.select("doc_id", "n_words", found.alias("found"))
    rows = rows.withColumn("base", F.filter("found", lambda x: x["base"]))
    labels = lambda of: F.array_join(F.array_sort(F.array_distinct(of)), ",")
    return rows.select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"),
        F.array_min("base.start").alias("first_word"), F.array_max("base.start").alias("last_word"),
        labels(F.col("base.label")).alias("base_labels"), labels(F.col("found.label")).alias("labels"),
        F.coalesce(F.array_max("found.share"), F.lit(0.0)).alias("score"),
    )
