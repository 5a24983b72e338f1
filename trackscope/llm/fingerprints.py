"""Document fingerprints by consistent weighted sampling.

A text is a bag of its word pairs, weighted by how often each comes. Every
sample draws two gamma values and one uniform value for each pair from its
hash, and takes the pair with the least draw; two texts take the same pair
with the probability of their generalised Jaccard similarity: the sum of the
smaller weights over the sum of the larger ones.
"""

from __future__ import annotations

import zlib
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackscope.llm.words import mix, shingle_hashes, slices, word_hashes
from trackscope.session import ship_package

SAMPLES = 64
DIGITS = 4  # hexadecimal, of each sample
WIDTH = 2

_SEEDS = np.random.default_rng(5).integers(1, 1 << 63, SAMPLES, dtype=np.uint64) | np.uint64(1)


@lru_cache(maxsize=1)
def _gamma() -> tuple[np.ndarray, np.ndarray]:
    """The gamma(2, 1) distribution at 65,536 evenly spaced probabilities, and its logarithm."""
    x = np.linspace(0, 40, 2_000_001)
    reached = 1 - (1 + x) * np.exp(-x)
    values = np.interp((np.arange(1 << 16) + 0.5) / (1 << 16), reached, x)
    return values.astype(np.float32), np.log(values).astype(np.float32)


def _samples(terms: np.ndarray, log_weights: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For each text, beginning at ``starts``, the 16-bit samples of its weighted terms."""
    gamma, log_gamma = _gamma()
    low = np.uint64(0xFFFF)
    heavy = np.flatnonzero(log_weights)
    order = np.arange(len(terms))
    out = np.empty((len(starts), SAMPLES), ">u2")
    for k, seed in enumerate(_SEEDS):
        bits = terms * seed
        bits ^= bits >> np.uint64(32)
        bits *= np.uint64(0xD6E8FEB86659FD93)
        r = gamma[bits >> np.uint64(48)]
        log_c = log_gamma[(bits >> np.uint64(32)) & low]
        beta = ((bits >> np.uint64(16)) & low).astype(np.float32) * np.float32(2**-16)
        step = np.zeros(len(terms), np.float32)  # of the weight, on the term's own scale
        step[heavy] = np.floor(log_weights[heavy] / r[heavy] + beta[heavy])
        draw = log_c - r * (step - beta + 1) + np.float32(1e4)
        # A positive float's bits grow with it: the least of (draw, place) names the term.
        least = np.minimum.reduceat((draw.view(np.int32).astype(np.int64) << 32) | order, starts) & 0xFFFFFFFF
        out[:, k] = mix(terms[least] + step[least].astype(np.int64).view(np.uint64)) >> np.uint64(48)
    return out


def fingerprints(texts: list[str | None]) -> list[str]:
    """A hexadecimal fingerprint of each whole text, empty for a null or empty one.

    A text of one word is that word, a text without words one term of its own.
    """
    out = []
    for _, encoded in slices(texts):
        hashes, bounds = shingle_hashes(*word_hashes(encoded), WIDTH)
        terms, weights, sizes = [], [], []
        for a, b, text in zip(bounds[:-1].tolist(), bounds[1:].tolist(), encoded, strict=True):
            own = hashes[a:b] if b > a else np.full(min(len(text), 1), zlib.crc32(text) + 1, np.uint64)
            distinct, counts = np.unique(own, return_counts=True)
            terms.append(distinct)
            weights.append(counts)
            sizes.append(len(distinct))
        full = np.array(sizes) > 0
        found = iter(())
        if full.any():
            starts = (np.cumsum(sizes) - sizes)[full]
            found = iter(_samples(np.concatenate(terms), np.log(np.concatenate(weights)).astype(np.float32), starts))
        out += [next(found).tobytes().hex() if some else "" for some in full]
    return out


def add_fingerprints(rows: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Add a fingerprint column for each text column: {text column: new column}."""
    ship_package(rows.sparkSession)

    @F.pandas_udf("string")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(fingerprints(texts.tolist()))

    return rows.withColumns({new: of(F.col(text)) for text, new in columns.items()})


def likeness(a: Column, b: Column) -> Column:
    """The share of equal samples of two fingerprints: 1 for two empty ones, 0 if only one is."""
    same = lambda i: F.substring(a, i * DIGITS + 1, DIGITS) == F.substring(b, i * DIGITS + 1, DIGITS)
    places = F.sequence(F.lit(0), F.lit(SAMPLES - 1))
    return F.when((a == "") | (b == ""), (a == b).cast("double")).otherwise(F.size(F.filter(places, same)) / SAMPLES)
