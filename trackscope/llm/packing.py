"""Packing documents' token ids into fixed windows with little padding.

Whole windows are cut from long documents. What is left of each document is
placed online by the sum-of-squares rule: of all fill levels that have an
open window with room, and a new window, take the one after which the squared
numbers of open windows by level sum to the least. An array counts the open
windows of each level.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackscope.llm.tokens import encoder
from trackscope.session import ship_package

WINDOW = 2048
COLUMNS = ("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")

# A piece: its document's id, start and number of ids, and the piece's own ids.
Piece = tuple[object, int, int, np.ndarray]


class Packer:
    """Places pieces of documents into windows of ``size`` ids."""

    def __init__(self, size: int = WINDOW) -> None:
        self.size = size
        self.levels = np.zeros(size + 1, np.int64)  # open windows by fill level
        self._open: dict[int, list[list[Piece]]] = {}

    def add(self, doc_id: object, ids: np.ndarray) -> Iterator[list[Piece]]:
        """Place a document; gives every window that this fills."""
        whole = len(ids) - len(ids) % self.size
        for at in range(0, whole, self.size):
            yield [(doc_id, at, len(ids), ids[at : at + self.size])]
        if whole < len(ids):
            yield from self._place((doc_id, whole, len(ids), ids[whole:].copy()))

    def _place(self, piece: Piece) -> Iterator[list[Piece]]:
        n, levels = len(piece[3]), self.levels
        room = self.size - n
        # From level h to h + n the sum of squares grows by 2 (N[h + n] - N[h]) + 2; a full window counts no more.
        growth = 2 * (levels[n : self.size + 1] - levels[: room + 1]) + 2
        growth[room] = 1 - 2 * levels[room]
        growth[levels[: room + 1] == 0] = np.iinfo(np.int64).max
        growth[0] = 2 * levels[n] + 1
        level = room - int(np.argmin(growth[::-1]))  # of equals, the fullest window
        window = self._open[level].pop() if level else []
        levels[level] -= level > 0
        window.append(piece)
        if level + n == self.size:
            yield window
        else:
            self._open.setdefault(level + n, []).append(window)
            levels[level + n] += 1

    def close(self) -> Iterator[list[Piece]]:
        """Lay what the open windows hold end to end, cut anew, so that at most one window needs padding."""
        window, room = [], self.size
        for level in sorted(self._open, reverse=True):
            for pieces in self._open[level]:
                for doc_id, start, total, ids in pieces:
                    while len(ids):
                        window.append((doc_id, start, total, ids[:room]))
                        start, ids, room = start + room, ids[room:], room - len(window[-1][3])
                        if not room:
                            yield window
                            window, room = [], self.size
        if window:
            yield window
        self._open.clear()
        self.levels[:] = 0


def pack_documents(
    docs: DataFrame, tokenizer: str, end_id: int, size: int = WINDOW, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per piece of each document: where it lies in its document and in which window.

    Every task packs its own rows and leaves at most one window to pad. A null
    or empty text is one ``end_id``; repeated rows and null ids are packed as
    they come; an empty table gives no rows. ``sequence_id`` holds the task's
    number in its upper bits.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, packer = encoder(tokenizer).encode, Packer(size)
        sequence = TaskContext.get().partitionId() << 33
        rows: list[tuple] = []

        def put(windows: Iterator[list[Piece]]) -> None:
            nonlocal sequence
            for window in windows:
                offset = 0
                for doc_id, start, total, ids in window:
                    rows.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes()), total, sequence, offset))
                    offset += len(ids)
                sequence += 1

        def drain() -> pd.DataFrame:
            out = pd.DataFrame(rows, columns=COLUMNS)
            rows.clear()
            return out.astype({"doc_id": "Int64"})

        for batch in batches:
            for doc_id, ids in zip(batch["id"].astype("Int64"), encode(batch["text"].tolist()), strict=True):
                put(packer.add(doc_id, np.append(ids, np.uint32(end_id)).astype("<u4")))
            if rows:
                yield drain()
        put(packer.close())
        if rows:
            yield drain()

    schema = ", ".join(f"{c} long" for c in COLUMNS)
    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInPandas(run, schema)
