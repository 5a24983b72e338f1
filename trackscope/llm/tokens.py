"""Token ids of whole texts by a tokenizer file, fast on corpora that repeat their words.

A byte-level BPE tokenizer never merges across the white space before a word,
so a text's ids are those of its words, one after the other. Each distinct
word goes through the tokenizers library once per Python worker; repeated
words are found by 64-bit hashes, a slice of the batch at a time.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import repeat

import numpy as np
import pandas as pd

from trackscope.llm.words import slices, span_hashes

CACHED_WORDS = 800_000
CACHED_BODIES = 400_000  # words without the signs after them

_SIGNS = ".,;:!?*&%$#|-"
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
# White space, or a byte that white space outside ASCII may begin with.
_MAYBE_SPACE = _SPACE.copy()
_MAYBE_SPACE[[0xC2, 0xE1, 0xE2, 0xE3]] = True


def _byte_letters() -> dict[int, str]:
    """The printable character that byte-level vocabularies use for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


class Encoder:
    """Ids as unsigned 32-bit integers. Special tokens' strings in a text are ordinary text."""

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        self._model = self._tokenizer.model
        self._letters = _byte_letters()
        self._bodies: dict[str, bytes] = {}
        self._known: dict[int, int] = {}  # a word's hash: its number
        self._ids = np.zeros(1 << 16, "<u4")  # all known words' ids, one after the other
        self._ends = np.zeros(1 << 14, np.int64)  # by a word's number + 1
        self._seen = np.zeros(1 << 14, np.int32)  # slices that held a word, by its number

    def _forget(self) -> None:
        """Keep the words that came in several slices, at most half of what there is room for."""
        n = len(self._known)
        keep = np.flatnonzero(self._seen[:n] > 1)
        if len(keep) > CACHED_WORDS // 2:
            keep = np.sort(keep[np.argsort(-self._seen[keep], kind="stable")[: CACHED_WORDS // 2]])
        sizes = np.diff(self._ends[: n + 1])[keep]
        ends = np.cumsum(sizes)
        total = int(ends[-1]) if len(ends) else 0
        self._ids[:total] = self._ids[np.arange(total) + np.repeat(self._ends[keep] - (ends - sizes), sizes)]
        self._ends[1 : len(keep) + 1] = ends
        self._seen[: len(keep)] = 1
        self._seen[len(keep) :] = 0
        hashes = list(self._known)
        self._known = {hashes[i]: number for number, i in enumerate(keep.tolist())}

    def _plain(self, text: str) -> bytes:
        return array("I", self._tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _word(self, word: str) -> bytes:
        body = word.rstrip(_SIGNS)
        letters = body[1:] if body[:1] == " " else body
        if not letters.isalpha():
            return self._plain(word)
        ids = self._bodies.get(body)
        if ids is None:
            mapped = body.encode().decode("latin-1").translate(self._letters)
            ids = self._bodies[body] = array("I", [t.id for t in self._model.tokenize(mapped)]).tobytes()
        if len(body) == len(word):
            return ids
        signs = word[len(body) :]
        if signs not in self._bodies:
            self._bodies[signs] = self._plain(signs)
        return ids + self._bodies[signs]

    def _learn(self, hashes: list[int], words: list[bytes]) -> None:
        if len(self._bodies) > CACHED_BODIES:
            self._bodies.clear()
        found = [self._word(w.decode("utf-8", "surrogatepass")) for w in words]
        first = len(self._known)
        ends = self._ends[first] + np.cumsum([len(x) // 4 for x in found])
        while len(self._ids) < ends[-1]:
            self._ids = np.concatenate([self._ids, np.zeros_like(self._ids)])
        while len(self._ends) <= first + len(words):
            self._ends = np.concatenate([self._ends, np.zeros_like(self._ends)])
            self._seen = np.concatenate([self._seen, np.zeros_like(self._seen)])
        self._ids[self._ends[first] : ends[-1]] = np.frombuffer(b"".join(found), np.uint32)
        self._ends[first + 1 : first + 1 + len(words)] = ends
        self._known.update(zip(hashes, range(first, first + len(words)), strict=True))

    def encode(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        """The ids of each whole text, in order; none for a null or empty one."""
        for _, encoded in slices(texts, lower=False):
            yield from self._slice(encoded)

    def _slice(self, encoded: list[bytes]) -> list[np.ndarray]:
        if len(self._known) > CACHED_WORDS:
            self._forget()
        joined = b"".join(encoded)
        if not joined:
            return [np.zeros(0, "<u4") for _ in encoded]
        data = np.frombuffer(joined, np.uint8)
        text_ends = np.cumsum([len(x) for x in encoded])
        # A word begins at each white space that a non-space follows; no pre-token spans that place.
        begins = np.zeros(len(data) + 1, bool)
        begins[: len(data) - 1] = _SPACE[data[:-1]] & ~_MAYBE_SPACE[data[1:]]
        begins[text_ends - 1] = False
        begins[text_ends] = True
        begins[0] = True
        edges = np.flatnonzero(begins)
        starts, ends = edges[:-1], edges[1:]
        which, distinct = pd.factorize(span_hashes(data, starts, ends))
        at = np.zeros(len(distinct), np.int64)
        at[which] = np.arange(len(which))  # a place where each word stands
        hashes = distinct.tolist()
        numbers = list(map(self._known.get, hashes, repeat(-1)))
        new = [i for i, n in enumerate(numbers) if n < 0]
        if new:
            spans = zip(starts[at[new]].tolist(), ends[at[new]].tolist(), strict=True)
            self._learn([hashes[i] for i in new], [joined[a:b] for a, b in spans])
            for i in new:
                numbers[i] = self._known[hashes[i]]
        self._seen[numbers] += 1
        word = np.array(numbers)[which]
        sizes = self._ends[word + 1] - self._ends[word]
        after = np.cumsum(sizes)
        ids = self._ids[np.arange(after[-1]) + np.repeat(self._ends[word] - (after - sizes), sizes)]
        cuts = np.concatenate([[0], after])[np.searchsorted(starts, text_ends)]
        return np.split(ids, cuts[:-1])


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The worker's own encoder for a tokenizer file, loaded once."""
    return Encoder(path)
