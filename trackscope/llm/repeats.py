"""Removal of passages that an earlier document already holds.

Every stretch of 50 bytes is compared with all others in the corpus, by an
induced suffix sort that is spread over Spark's shuffles:

1. A suffix of the text is a sample where its first 16 bytes have the lowest
   hash among the next 35 suffixes. So every stretch of 50 bytes leans on one
   sample inside it, and equal stretches on equal samples.
2. Samples whose 16 bytes stand only once in the corpus are set aside. The
   others are shuffled by these bytes, with the text around them.
3. The samples of a bucket are sorted, with the length of the prefix that
   neighbours share. From their order follows that of the suffixes one byte
   to the left, by a stable sort on that byte alone, with the shared lengths;
   from theirs the next, and so on. Equal stretches end up side by side, and
   all but those of the smallest document are repeats.

Texts lie in shard files in the shared folder, so only samples are shuffled,
never whole texts. The sort holds one bucket at a time, of a fixed mean size
however large the corpus is.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackscope.llm.storage import fresh_folder, open_store
from trackscope.session import materialize, ship_package

WIDTH = 50
GRAM = 16
REACH = WIDTH - GRAM + 1  # suffixes among which a sample is the lowest
SHARD_BYTES = 8 << 20
BUCKET_BYTES = 16 << 20
CHUNK = 1 << 20
LAST = np.iinfo(np.int64).max

# Grams in this share of the documents are taken as samples only where no other gram is near. They are
# found in a sample of documents, and matter for the spread of the work, not for its result.
COMMON_SHARE, COMMON_DOCS, COMMON_SHARDS = 0.01, 200, 16

_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def _pack(values: np.ndarray) -> bytes:
    """Compressed bytes of an array, all first bytes first."""
    return zstandard.compress(np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize).T).tobytes(), 1)


def _unpack(packed: bytes, kind: type) -> np.ndarray:
    data = np.frombuffer(zstandard.decompress(packed), np.uint8)
    width = np.dtype(kind).itemsize
    return np.ascontiguousarray(data.reshape(width, len(data) // width).T).view(kind).ravel()


def _write_shards(batches: Iterator[pa.RecordBatch], folder: str, most: int) -> Iterator[pa.RecordBatch]:
    """Write texts to files of about ``most`` bytes. A retried task writes new files, so listed ones never change."""
    fs, base = open_store(folder)
    fs.create_dir(base, recursive=True)
    held, size = [], 0

    def write() -> pa.RecordBatch:
        shard = uuid.uuid4().int >> 65
        pq.write_table(pa.Table.from_batches(held), f"{base}/{shard}", filesystem=fs, compression="zstd")
        return pa.RecordBatch.from_pydict({"shard": [shard], "bytes": [size]})

    for batch in batches:
        lengths = np.diff(np.frombuffer(batch.column(1).cast(pa.large_binary()).buffers()[1], np.int64)[: batch.num_rows + 1])
        at = 0
        for i, n in enumerate(lengths.tolist(), 1):
            size += n
            if size >= most or i == batch.num_rows:
                held.append(batch.slice(at, i - at))
                at = i
            if size >= most:
                yield write()
                held, size = [], 0
    if held:
        yield write()


def _read_shard(folder: str, shard: int) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Document ids, all texts' bytes in one array, and where each text begins (with the end)."""
    fs, base = open_store(folder)
    table = pq.read_table(f"{base}/{shard}", filesystem=fs, partitioning=None).combine_chunks()
    texts = table.column("text").to_pylist()
    data = np.frombuffer(b"".join([*texts, bytes(WIDTH + GRAM)]), np.uint8)
    return table.column("doc_id").combine_chunks(), data, np.concatenate([[0], np.cumsum([len(t) for t in texts], dtype=np.int64)])


def _grams(data: np.ndarray) -> np.ndarray:
    """A 63-bit hash of the 16 bytes from each position on."""
    halves = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
    mixed = (halves[:-8] * _A + halves[8:]) * _B
    mixed ^= mixed >> np.uint64(29)
    mixed *= _A
    return mixed >> np.uint64(1)


def _lowest(grams: np.ndarray) -> np.ndarray:
    """For each position, that of the lowest gram among the next ``REACH``; the first of equal ones."""
    rows = -(-len(grams) // REACH)
    packed = np.full(rows * REACH, ~np.uint64(63), np.uint64)
    packed[: len(grams)] = grams & ~np.uint64(63)
    packed = packed.reshape(rows, REACH) | np.arange(REACH, dtype=np.uint64)
    from_left = np.minimum.accumulate(packed, axis=1).ravel()
    to_right = np.minimum.accumulate(packed[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(grams) - REACH + 1
    here, there = to_right[:n], from_left[REACH - 1 : REACH - 1 + n]
    block = np.arange(rows) * REACH
    first = here >> np.uint64(6) <= there >> np.uint64(6)
    own, later = np.repeat(block, REACH)[:n], np.repeat(block, REACH)[REACH - 1 : REACH - 1 + n]
    return np.where(first, own + (here & np.uint64(63)).astype(np.int64), later + (there & np.uint64(63)).astype(np.int64))


def _is_common(grams: np.ndarray, common: np.ndarray) -> np.ndarray:
    """Which grams are among the sorted ``common`` ones."""
    maybe = np.zeros(1 << 20, bool)
    maybe[common >> np.uint64(43)] = True
    found = maybe[grams >> np.uint64(43)]
    found[found] = np.isin(grams[found], common)
    return found


def _samples(data: np.ndarray, bounds: np.ndarray, common: np.ndarray) -> np.ndarray:
    """Rows start, count, back, key: the ``count`` stretches from ``start`` on lean on the sample at ``start + back``; ``key`` stands for its bytes."""
    found = [np.zeros((4, 0), np.int64)]
    for at in range(0, int(bounds[-1]), CHUNK):
        part = data[at : min(at + CHUNK, int(bounds[-1])) + WIDTH - 1]
        grams = _grams(part)
        lowest = _lowest(grams | (_is_common(grams, common).astype(np.uint64) << np.uint64(63)) if len(common) else grams)
        n = len(lowest)
        ends = bounds[1:][(bounds[1:] > at) & (bounds[:-1] < at + n + WIDTH)] - at
        cut = np.zeros(n + 1, np.int64)  # stretches that would pass the end of a text
        np.add.at(cut, np.clip(ends - WIDTH + 1, 0, n), 1)
        np.add.at(cut, np.clip(ends, 0, n), -1)
        whole = np.flatnonzero(np.cumsum(cut[:-1]) == 0)
        low = lowest[whole]
        begins = np.flatnonzero(np.diff(low, prepend=-1) | (np.diff(whole, prepend=-2) != 1))
        first = whole[begins]
        found.append(np.stack([first + at, np.diff(begins, append=len(whole)), low[begins] - first, (grams[low[begins]] * _A).view(np.int64)]))
    return np.concatenate(found, axis=1)


def _text_keys(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each stretch of 50 to 96 bytes."""
    words = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
    key = lengths.astype(np.uint64)
    for offset in range(0, 96, 8):
        key = (key ^ words[starts + np.minimum(offset, lengths - 8)]) * _A
        key ^= key >> np.uint64(31)
    return key


def _gather(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The bytes of all stretches, one after another."""
    ends = np.cumsum(lengths)
    return data[np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)]


def repeated_stretches(text: np.ndarray, at: np.ndarray, back: np.ndarray, count: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which stretches of 50 bytes also stand in a smaller document: numbers of their samples, and how far before these they begin.

    Sample i is the suffix of ``text`` at ``at[i]``, and ``count[i]``
    stretches lean on it, from ``back[i]`` bytes before it on.
    """
    prefixes = np.lib.stride_tricks.sliding_window_view(text, WIDTH)[at]
    order = np.argsort(np.ascontiguousarray(prefixes).view(f"S{WIDTH}").ravel(), kind="stable")
    prefixes = prefixes[order]
    differ = prefixes[1:] != prefixes[:-1]
    shared = np.zeros(len(at), np.uint8)  # bytes that a suffix shares with the one before it
    shared[1:] = np.where(differ.any(axis=1), differ.argmax(axis=1), WIDTH)
    least = back - count + 1
    samples, offsets = [], []
    for step in range(REACH):
        equal = shared >= WIDTH
        grouped = np.flatnonzero(equal | np.append(equal[1:], False))
        if len(grouped):
            who = order[grouped]
            leans = least[who] <= step
            doc = np.where(leans, docs[who], LAST)
            first = np.flatnonzero(~equal[grouped])
            smallest = np.repeat(np.minimum.reduceat(doc, first), np.diff(first, append=len(who)))
            again = who[leans & (doc > smallest)]
            samples.append(again)
            offsets.append(np.full(len(again), step))
        # One byte to the left: sort by it, and keep the order among equal ones.
        onward = np.flatnonzero(back[order] > step)
        if not len(onward):
            break
        byte = text[at[order[onward]] - step - 1]
        moved = np.argsort(byte, kind="stable")
        places, byte = onward[moved], byte[moved]
        shared = _least_between(shared, places) + np.uint8(1)
        shared[np.flatnonzero(np.diff(byte, prepend=byte[0])) if len(byte) else []] = 0
        shared[0] = 0
        order = order[places]
    return np.concatenate([*samples, np.zeros(0, np.int64)]).astype(np.int64), np.concatenate([*offsets, np.zeros(0, np.int64)]).astype(np.int64)


def _least_between(values: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The least of ``values`` after each place's forerunner up to the place itself; 0 where places do not rise."""
    levels = [values]
    while 2 ** len(levels) <= len(values):
        half = 2 ** (len(levels) - 1)
        level = levels[-1].copy()
        np.minimum(level[half:], levels[-1][:-half], out=level[half:])  # least of the 2 * half values up to here
        levels.append(level)
    table = np.stack(levels)
    gap = np.diff(places, prepend=places[0])
    rising = gap > 0
    level = np.frexp(np.maximum(gap, 1))[1] - 1
    first = np.where(rising, places - gap + 2**level, 0)
    return np.where(rising, np.minimum(table[level, places], table[level, first]), 0).astype(np.uint8)


def _runs(starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Consecutive numbers of a sorted array as first ones and counts."""
    begins = np.flatnonzero(np.diff(starts, prepend=-2) != 1)
    return starts[begins], np.diff(begins, append=len(starts))


def _common_grams(shards: DataFrame, folder: str) -> np.ndarray:
    """Sorted grams that are common in a sample of at most 3,200 documents.

    At least 20 documents hold each, and one in a hundred of those in the
    shards where it was seen. So there are at most 160 times as many as a
    document has bytes on average, at any size of the corpus.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (s for b in batches for s in b.column(0).to_pylist()):
            _, data, bounds = _read_shard(folder, shard)
            spans = [(a, b) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()) if GRAM <= b - a <= CHUNK][:COMMON_DOCS]
            grams = np.concatenate([np.zeros(0, np.uint64), *(np.unique(_grams(data[a:b])) for a, b in spans)])
            values, counts = np.unique(grams, return_counts=True)
            often = counts > max(1, COMMON_SHARE * len(spans) / 4)
            yield pa.RecordBatch.from_pydict({"gram": values[often].view(np.int64), "n": counts[often].astype(np.int64), "docs": np.full(often.sum(), len(spans))})

    sample = shards.select("shard").orderBy("shard").limit(COMMON_SHARDS).repartition(COMMON_SHARDS, "shard")
    seen = sample.mapInArrow(count, "gram long, n long, docs long").groupBy("gram").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    rows = seen.where((F.col("n") >= F.col("docs") * COMMON_SHARE) & (F.col("n") >= 20)).select("gram").toPandas()
    return np.sort(rows["gram"].to_numpy(np.int64).view(np.uint64))


def _bucket_slices(keys: np.ndarray, bits: int) -> Iterator[tuple[int, np.ndarray]]:
    """The places of each bucket's keys; a bucket holds the keys that agree in their first ``bits`` bits."""
    buckets = (keys >> np.uint64(1) >> np.uint64(63 - bits)).astype(np.int64)
    order = np.argsort(buckets, kind="stable")
    first = np.flatnonzero(np.diff(buckets[order], prepend=-1))
    for a, b in zip(first.tolist(), [*first[1:].tolist(), len(order)]):
        yield int(buckets[order[a]]), order[a:b]


def _short(keys: np.ndarray, bits: int) -> np.ndarray:
    """The 32 bits of each key after those that name its bucket."""
    return ((keys << np.uint64(bits)) >> np.uint64(32)).astype(np.uint32)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each text without the bytes that a smaller document's text has too, in a stretch of 50 bytes or more.

    Texts are compared as UTF-8 bytes, as they come in, and stretches lie
    within one text. Returned are doc_id, n_bytes, the removed ``spans``
    (start, length) and the ``kept`` bytes, which may begin or end inside a
    character. Null texts count as empty; texts under 50 bytes stay whole.
    Rows with equal ids count as one document and remove nothing from each
    other; null ids come last. Every row gives one row, and other columns are
    left out. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder, most = fresh_folder(spark, "texts"), SHARD_BYTES
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    shards = materialize(rows.mapInArrow(lambda batches: _write_shards(batches, folder, most), "shard long, bytes long"), "shards")
    n, size = shards.agg(F.count("*"), F.coalesce(F.sum("bytes"), F.lit(0))).first()
    bits = max(0, math.ceil(math.log2(max(1, size) / BUCKET_BYTES)))
    tasks = max(1, min(n, 100_000))
    buckets = min(4 << bits, 100_000)  # given by number, so that little data with much work isn't merged into few tasks
    common = _common_grams(shards, folder)

    def name_samples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each shard's sample keys; one twice where several documents have it."""
        for shard in (s for b in batches for s in b.column(0).to_pylist()):
            _, data, bounds = _read_shard(folder, shard)
            start, _, _, key = _samples(data, bounds, common)
            keys, doc = key.view(np.uint64), np.searchsorted(bounds, start, side="right")
            for bucket, places in _bucket_slices(keys, bits):
                short = _short(keys[places], bits).astype(np.uint64)
                # Documents of a shard are numbered, so a key and its document make one number.
                once = np.unique((short << np.uint64(32)) | doc[places].astype(np.uint64)) >> np.uint64(32)
                first = np.diff(once, prepend=np.uint64(1 << 40)) != 0
                second = ~first & np.append(True, first[:-1])
                kept = once[first | second].astype(np.uint32)
                yield pa.RecordBatch.from_pydict({"bucket": [bucket], "shard": [shard], "keys": [_pack(np.diff(kept, prepend=np.uint32(0)))]})

    def find_shared(rows: pa.Table) -> pa.Table:
        """Of each shard's keys, those that another document has too."""
        keys = [np.cumsum(_unpack(k, np.uint32), dtype=np.uint32) for k in rows.column("keys").to_pylist()]
        merged = np.sort(np.concatenate(keys))
        shared = np.unique(merged[1:][merged[1:] == merged[:-1]])
        padded = np.append(shared, np.uint32(0))
        own = [_pack(np.unique(k[(padded[np.searchsorted(shared, k)] == k) & (len(shared) > 0)])) for k in keys]
        return pa.table({"shard": rows.column("shard"), "bucket": rows.column("bucket"), "keys": pa.array(own, pa.binary())})

    def cut_samples(rows: pa.Table) -> pa.Table:
        """A shard's shared samples with the text around them, by bucket, and the repeats that the shard shows by itself."""
        shard = rows.column("shard")[0].as_py()
        ids, data, bounds = _read_shard(folder, shard)
        start, count, back, key = _samples(data, bounds, common)
        keys, shared = key.view(np.uint64), np.zeros(len(key), bool)
        wanted = dict(zip(rows.column("bucket").to_pylist(), rows.column("keys").to_pylist()))
        for bucket, places in _bucket_slices(keys, bits):
            if bucket in wanted:
                shared[places] = np.isin(_short(keys[places], bits), _unpack(wanted[bucket], np.uint32))
        start, count, back, keys = start[shared], count[shared], back[shared], keys[shared]
        doc = ids.fill_null(LAST).to_numpy()[np.searchsorted(bounds, start, side="right") - 1]
        # Of equal samples with equal surroundings, only the smallest document's go on.
        _, same = np.unique(_text_keys(data, start, count + WIDTH - 1), return_inverse=True)
        smallest = np.full(same.max(initial=-1) + 1, LAST)
        np.minimum.at(smallest, same, doc)
        again = doc > smallest[same]
        known = _runs(_gather(np.arange(len(data)), start[again], count[again]))
        out = [{"bucket": shard % (1 << bits), "shard": shard, "starts": _pack(known[0]), "counts": _pack(known[1])}]
        start, count, back, keys, doc = (x[~again] for x in (start, count, back, keys, doc))
        for bucket, places in _bucket_slices(keys, bits):
            text = _gather(data, start[places], count[places] + WIDTH - 1)
            out.append({
                "bucket": bucket, "shard": shard, "starts": _pack(start[places]), "counts": _pack(count[places].astype(np.uint8)),
                "backs": _pack(back[places].astype(np.uint8)), "docs": _pack(doc[places]), "text": zstandard.compress(text.tobytes(), 1),
            })
        return pa.Table.from_pylist(out, schema=parts)

    parts = pa.schema([("bucket", pa.int64()), ("shard", pa.int64()), *((c, pa.binary()) for c in ("starts", "counts", "backs", "docs", "text"))])

    def compare(rows: pa.Table) -> pa.Table:
        """The repeated stretches of each shard, from a bucket of samples."""
        done = [r for r in rows.to_pylist() if r["text"] is None]
        found = [{c: r[c] for c in ("shard", "starts", "counts")} for r in done]
        open_rows = [r for r in rows.to_pylist() if r["text"] is not None]
        if open_rows:
            start, docs = (np.concatenate([_unpack(r[c], np.int64) for r in open_rows]) for c in ("starts", "docs"))
            count, back = (np.concatenate([_unpack(r[c], np.uint8) for r in open_rows]).astype(np.int64) for c in ("counts", "backs"))
            text = np.frombuffer(b"".join([*(zstandard.decompress(r["text"]) for r in open_rows), bytes(WIDTH)]), np.uint8)
            lengths = count + WIDTH - 1
            sample, before = repeated_stretches(text, np.cumsum(lengths) - lengths + back, back, count, docs)
            sizes = [len(_unpack(r["backs"], np.uint8)) for r in open_rows]
            origin = np.repeat(np.arange(len(open_rows)), sizes)[sample]
            places = start[sample] + back[sample] - before
            order = np.lexsort((places, origin))
            edges = np.searchsorted(origin[order], np.arange(len(open_rows) + 1))
            for r, a, b in zip(open_rows, edges[:-1], edges[1:]):
                if b > a:
                    first, counts = _runs(places[order[a:b]])
                    found.append({"shard": r["shard"], "starts": _pack(first), "counts": _pack(counts)})
        return pa.Table.from_pylist(found, schema=pa.schema([("shard", pa.int64()), ("starts", pa.binary()), ("counts", pa.binary())]))

    def take_out(rows: pa.Table) -> pa.Table:
        """A shard's documents without their repeated bytes."""
        ids, data, bounds = _read_shard(folder, rows.column("shard")[0].as_py())
        change = np.zeros(int(bounds[-1]) + 1, np.int32)
        for starts, counts in zip(rows.column("starts").to_pylist(), rows.column("counts").to_pylist()):
            if starts is not None:
                first = _unpack(starts, np.int64)
                np.add.at(change, first, 1)
                np.add.at(change, first + _unpack(counts, np.int64) + WIDTH - 1, -1)
        gone = np.cumsum(change[:-1]) > 0
        begins, stops = gone.copy(), gone.copy()
        inner = bounds[(bounds > 0) & (bounds < len(gone))]
        begins[1:] &= ~gone[:-1]
        stops[:-1] &= ~gone[1:]
        begins[inner] = gone[inner]
        stops[inner - 1] = gone[inner - 1]
        first, last = np.flatnonzero(begins), np.flatnonzero(stops)
        each = np.searchsorted(first, bounds)
        whose = np.repeat(np.arange(len(bounds) - 1), np.diff(each))
        spans = pa.StructArray.from_arrays([pa.array(first - bounds[whose]), pa.array(last - first + 1)], ["start", "length"])
        kept = [data[a:b][~gone[a:b]].tobytes() for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
        return pa.table({"doc_id": ids, "n_bytes": np.diff(bounds), "spans": pa.ListArray.from_arrays(pa.array(each, pa.int32()), spans), "kept": pa.array(kept, pa.binary())})

    named = shards.select("shard").repartition(tasks, "shard").mapInArrow(name_samples, "bucket long, shard long, keys binary")
    shared = named.repartition(buckets, "bucket").groupBy("bucket").applyInArrow(find_shared, "shard long, bucket long, keys binary")
    cut = shared.repartition(tasks, "shard").groupBy("shard").applyInArrow(cut_samples, "bucket long, shard long, starts binary, counts binary, backs binary, docs binary, text binary")
    repeats = cut.repartition(buckets, "bucket").groupBy("bucket").applyInArrow(compare, "shard long, starts binary, counts binary")
    every = repeats.unionByName(shards.select("shard"), allowMissingColumns=True).repartition(tasks, "shard")
    return every.groupBy("shard").applyInArrow(take_out, "doc_id long, n_bytes long, spans array<struct<start: long, length: long>>, kept binary")


def describe_kept(docs: DataFrame) -> DataFrame:
    """Per document how many bytes and spans go, and a digest of the bytes that stay."""
    return remove_repeats(docs).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )
