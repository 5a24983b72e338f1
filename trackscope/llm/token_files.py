"""Token ids of a corpus in grammar-compressed binary files, readable document by document.

Each file holds a run of documents in ascending order of their ids. Within a
file, pairs of symbols that stand side by side often are replaced, round
after round, by new symbols (Re-Pair); the file keeps the rules and how many
ids each one expands to, so that one document can be decoded alone.

File layout, little-endian: 8 bytes ``RPTOKEN1``; five unsigned 64-bit
counts (documents, terminals, rules, symbols, bytes a symbol); then the
documents' ids (int64), each document's first symbol and first token with the
ends (int64), the terminals' token ids (uint32), the rules' left and right
symbols (uint32 each), the rules' expansion lengths (uint32), the symbols.
"""

from __future__ import annotations

import io
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackscope.llm.storage import open_store
from trackscope.llm.tokens import encoder
from trackscope.session import materialize, ship_package

MAGIC = b"RPTOKEN1"
SHARD_TOKENS = 1 << 22
LEAST_COUNT = 16
LEAST_GAIN = 5e-3  # rounds go on while they replace at least this share of the symbols
_SLOT_BITS = 20


def _frequent_pairs(symbols: np.ndarray, last: np.ndarray, most: int, newest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Frequent pairs of symbols as codes, the places where one stands, and which of them stands there.

    Only pairs with a symbol from ``newest`` on are looked at.
    """
    if newest:
        new = symbols >= newest
        among = np.flatnonzero(new[:-1] | new[1:])
        codes, ends = (symbols[among].astype(np.uint32) << np.uint32(16)) | symbols[among + 1], last[among]
    else:
        among = None
        codes, ends = (symbols[:-1].astype(np.uint32) << np.uint32(16)) | symbols[1:], last[:-1]
    slots = (codes * np.uint32(0x9E3779B1)) >> np.uint32(32 - _SLOT_BITS)
    slots[ends] = 1 << _SLOT_BITS  # a slot of its own for pairs that two documents share
    counts = np.bincount(slots, minlength=(1 << _SLOT_BITS) + 1)[:-1]
    often = np.flatnonzero(counts >= LEAST_COUNT)
    if len(often) > most:
        often = often[np.argpartition(-counts[often], most - 1)[:most]]
    number = np.full((1 << _SLOT_BITS) + 1, -1, np.int32)
    number[often] = np.arange(len(often))
    which = number[slots]
    at = np.flatnonzero(which >= 0)
    which, codes = which[at], codes[at]
    # The slot stands for the pair seen in it last; other pairs in it wait for a later round.
    pairs = np.zeros(len(often), np.uint32)
    pairs[which] = codes
    same = pairs[which] == codes
    at = at[same]
    return pairs, at if among is None else among[at], which[same]


def _numbered(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ids in order, and each id's place among them."""
    if not len(ids) or (most := int(ids.max())) >= 1 << 24:
        terminals, places = np.unique(ids, return_inverse=True)
        return terminals, places.astype(np.uint32)
    held = np.zeros(most + 1, bool)
    held[ids] = True
    return np.flatnonzero(held).astype(ids.dtype), (np.cumsum(held, dtype=np.uint32) - np.uint32(1))[ids]


def compress(ids: np.ndarray, bounds: np.ndarray) -> dict[str, np.ndarray]:
    """Re-Pair over documents' ids, laid end to end and cut at ``bounds``; no rule spans two documents."""
    terminals, symbols = _numbered(ids)
    last = np.zeros(len(symbols), bool)
    last[bounds[1:][np.diff(bounds) > 0] - 1] = True
    left, right = [], []
    lengths = np.ones(len(terminals), np.int64)
    # A file of up to 65,536 distinct symbols needs two bytes a symbol.
    room = (1 << 16) - len(terminals)
    # A round over all pairs leaves few frequent ones, so the next rounds look at pairs with a new symbol,
    # until these are used up and all pairs get another look.
    newest, gained = 0, 0
    while len(symbols) > 1 and room > 0:
        pairs, hits, rule = _frequent_pairs(symbols, last, max(1, room // 3), newest)
        enough = LEAST_GAIN * len(symbols)
        # Of pairs that overlap in a row, every other one is replaced.
        run = np.flatnonzero(np.diff(hits, prepend=-2) > 1)
        chosen = (hits - np.repeat(hits[run], np.diff(np.append(run, len(hits))))) % 2 == 0
        hits, rule = hits[chosen], rule[chosen]
        gained += len(hits)
        if len(hits) < enough:
            if gained < enough or not newest:
                break
            newest, gained = 0, 0
            continue
        newest = len(lengths)
        used = np.bincount(rule, minlength=len(pairs)) > 0
        a, b = pairs[used] >> np.uint32(16), pairs[used] & np.uint32(0xFFFF)
        symbols[hits] = (len(lengths) + np.cumsum(used) - 1)[rule]
        last[hits] = last[hits + 1]
        keep = np.ones(len(symbols), bool)
        keep[hits + 1] = False
        symbols, last = symbols[keep], last[keep]
        left.append(a)
        right.append(b)
        lengths = np.concatenate([lengths, lengths[a] + lengths[b]])
        room -= len(a)
    tokens = np.concatenate([[0], np.cumsum(lengths[symbols])]) if len(symbols) else np.zeros(1, np.int64)
    none = np.zeros(0, np.int64)
    return {
        "cuts": np.searchsorted(tokens, bounds),
        "terminals": terminals.astype("<u4"),
        "left": np.concatenate([none, *left]).astype("<u4"),
        "right": np.concatenate([none, *right]).astype("<u4"),
        "lengths": lengths[len(terminals) :].astype("<u4"),
        "symbols": symbols.astype("<u2" if len(lengths) <= 1 << 16 else "<u4"),
    }


def pack(doc_ids: np.ndarray, ids: np.ndarray, bounds: np.ndarray) -> bytes:
    """One file's bytes for documents whose ids lie end to end, cut at ``bounds``."""
    g = compress(ids, bounds)
    counts = [len(doc_ids), len(g["terminals"]), len(g["left"]), len(g["symbols"]), g["symbols"].itemsize]
    arrays = [np.asarray(doc_ids, "<i8"), g["cuts"].astype("<i8"), np.asarray(bounds, "<i8")]
    arrays += [g[k] for k in ("terminals", "left", "right", "lengths", "symbols")]
    return MAGIC + np.array(counts, "<u8").tobytes() + b"".join(x.tobytes() for x in arrays)


class TokenFile:
    """One token file, opened from its bytes; documents are decoded alone or all at once."""

    def __init__(self, data: bytes) -> None:
        if data[:8] != MAGIC:
            raise ValueError("not a token file")
        source = io.BytesIO(data[8:])
        take = lambda kind, n: np.frombuffer(source.read(np.dtype(kind).itemsize * n), kind)
        docs, terminals, rules, symbols, width = take("<u8", 5).tolist()
        self.doc_ids, self._cuts, self.bounds = take("<i8", docs), take("<i8", docs + 1), take("<i8", docs + 1)
        words, left, right = take("<u4", terminals), take("<u4", rules), take("<u4", rules)
        self._sizes = np.concatenate([np.ones(terminals, np.int64), take("<u4", rules)])
        self._symbols = take(f"<u{width}", symbols)
        # Each symbol's whole expansion, one after the other; rules refer to earlier symbols only.
        self._at = np.concatenate([[0], np.cumsum(self._sizes)])
        self._expanded = np.zeros(self._at[-1], "<u4")
        self._expanded[:terminals] = words
        at = self._at.tolist()
        for i, (a, b) in enumerate(zip(left.tolist(), right.tolist(), strict=True), terminals):
            middle = at[i] + at[a + 1] - at[a]
            self._expanded[at[i] : middle] = self._expanded[at[a] : at[a + 1]]
            self._expanded[middle : at[i + 1]] = self._expanded[at[b] : at[b + 1]]

    def _decode(self, first: int, end: int) -> np.ndarray:
        symbols = self._symbols[first:end].astype(np.int64)
        sizes = self._sizes[symbols]
        after = np.cumsum(sizes)
        total = int(after[-1]) if len(after) else 0
        return self._expanded[np.arange(total) + np.repeat(self._at[symbols] - (after - sizes), sizes)]

    def document(self, i: int) -> np.ndarray:
        """The ids of the file's i-th document, without decoding the others."""
        return self._decode(self._cuts[i], self._cuts[i + 1])

    def documents(self) -> Iterator[np.ndarray]:
        """The ids of every document, in order."""
        ids = self._decode(0, len(self._symbols))
        return iter(np.split(ids, self.bounds[1:-1])) if len(self.doc_ids) else iter(())


def write_token_files(
    docs: DataFrame, folder: str, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Write every document's ids, each document ended by ``end_id``, and return the list of files.

    Files follow the order of the ids; a null text is an empty one, and a
    null id counts as 0. Repeated rows are written as often as they come. An empty table gives no files. Tasks that
    are run again write new files; only those listed count. Returns path,
    part, first_doc, n_docs, n_tokens.
    """
    spark = docs.sparkSession
    ship_package(spark)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, inside = open_store(folder)
        store.create_dir(inside, recursive=True)
        encode, part = encoder(tokenizer).encode, TaskContext.get().partitionId()
        held: list[np.ndarray] = []
        keys: list[int] = []
        size = 0

        def flush() -> pd.DataFrame:
            path = f"{inside}/tokens-{part:05d}-{uuid.uuid4().hex}.bin"
            bounds = np.concatenate([[0], np.cumsum([len(x) for x in held])])
            with store.open_output_stream(path) as out:
                out.write(pack(np.array(keys), np.concatenate(held), bounds))
            return pd.DataFrame({"path": [path], "part": [part], "first_doc": [keys[0]], "n_docs": [len(keys)], "n_tokens": [int(bounds[-1])]})

        number = 0
        for batch in batches:
            for key, ids in zip(batch["id"].tolist(), encode(batch["text"].tolist()), strict=True):
                held.append(np.append(ids, np.uint32(end_id)).astype("<u4"))
                keys.append(key)
                size += len(held[-1])
                if size >= SHARD_TOKENS:
                    yield flush().assign(number=number)
                    held, keys, size, number = [], [], 0, number + 1
        if held:
            yield flush().assign(number=number)

    rows = docs.select(F.coalesce(F.col(id_col), F.lit(0)).cast("long").alias("id"), F.col(text_col).alias("text"))
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id")
    columns = "path string, part int, first_doc long, n_docs long, n_tokens long, number int"
    return materialize(ordered.mapInPandas(write, columns), "token-files")


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """Per document of the listed files: doc_id, start, n_tokens and the CRC-32 of its ids, all decoded."""
    spark = files.sparkSession
    ship_package(spark)
    by_part = files.groupBy("part").agg(F.sum("n_tokens").alias("in_part"))
    before = F.sum("in_part").over(Window.orderBy("part")) - F.col("in_part")
    parts = by_part.select("part", before.alias("before_part"))
    earlier = F.sum("n_tokens").over(Window.partitionBy("part").orderBy("number")) - F.col("n_tokens")
    placed = files.join(parts, "part").select("path", (F.col("before_part") + earlier).alias("first"))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, _ = open_store(folder)
        for batch in batches:
            for path, first in zip(batch["path"], batch["first"], strict=True):
                with store.open_input_stream(path) as source:
                    f = TokenFile(source.read())
                crc = [zlib.crc32(ids.tobytes()) for ids in f.documents()]
                yield pd.DataFrame({"doc_id": f.doc_ids, "start": first + f.bounds[:-1], "n_tokens": np.diff(f.bounds), "ids_crc32": crc})

    # Given a number, Spark keeps to it; else it would merge the short list of files into one task.
    spread = placed.repartition(max(1, min(files.count(), 100_000)), "path")
    return spread.mapInPandas(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
