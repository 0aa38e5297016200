"""Remove passages that repeat across documents, by exact windows of words.

Every window of a text has a minimiser: among its short runs of words, the first
in a fixed order.  Neighbouring windows mostly share theirs, so a stretch of
windows travels as one packed string to the minimiser's bucket, where equal
windows must meet.  The order puts long runs first; these are rare in any
language, which keeps buckets of common phrases from growing.  Buckets are sent in
groups, so that many strings are compressed together; the number of groups follows
``spark.sql.shuffle.partitions``, and a task holds one group at a time.

Equal stretches inside one batch of documents are settled there: only the
smallest document's copy travels on, so a passage that a third of all documents
share sends one string per batch.  Stretches over such a passage's edges differ by
each document's own words but still share a minimiser.  Buckets that a sample shows
to be crowded are therefore not sent: their windows are dealt out one by one, by
their own hash, and the smallest document of each is found by partial aggregation.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from ledgercast.llm.sorted_groups import group_starts, whole_groups

RUN_WORDS = 2
GROUPS_PER_PARTITION = 2
PART_BYTES = 4 << 20
#: A bucket is crowded from about so many stretches, judged by one of SAMPLED documents.
#: The sample only decides which way a bucket's windows go; both are exact.
CROWDED_STRETCHES, SAMPLED = 20_000, 64
PACKED = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", compression_level=6))
STRETCHES = pa.schema([("bucket", pa.uint32()), ("doc", pa.int64()), ("start", pa.int32()), ("stop", pa.int32()),
                       ("packed", pa.large_binary())])
RANGES = pa.schema([("doc", pa.int64()), ("start", pa.int32()), ("stop", pa.int32())])
FACTOR = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(FACTOR), -1, 1 << 64))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * FACTOR
    return x ^ (x >> np.uint64(29))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    return np.cumprod(np.concatenate((np.ones(1, np.uint64), np.full(n - 1, base, np.uint64))))


def stretches(joined: bytes, words: int, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Stretches of windows with one minimiser in a text of single-spaced words.

    Returns, per stretch: minimiser, first word, end word (exclusive), first byte
    and end byte.  A text with fewer words than ``window`` has none.
    """
    data = np.frombuffer(joined, np.uint8)
    ends = np.concatenate((np.flatnonzero(data == 32), [len(data)]))
    starts = np.concatenate(([0], ends[:-1] + 1))
    runs = words - RUN_WORDS + 1
    last = starts[:runs], ends[RUN_WORDS - 1:]
    # A run's hash: its bytes as digits of a number, scaled so that place doesn't matter.
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum((data + np.uint64(1)) * _powers(FACTOR, len(data)))))
    hashes = _mixed((sums[last[1]] - sums[last[0]]) * _powers(INVERSE, len(data))[last[0]])
    length = np.minimum(last[1] - last[0], 255).astype(np.uint64)
    order = (np.uint64(255) - length) << np.uint64(56) | hashes >> np.uint64(8)
    least = order[:words - window + 1].copy()
    for shift in range(1, window - RUN_WORDS + 1):
        np.minimum(least, order[shift:shift + len(least)], out=least)
    first = np.concatenate(([0], np.flatnonzero(least[1:] != least[:-1]) + 1))
    stop = np.concatenate((first[1:], [len(least)])) + window - 1
    return least[first], first, stop, starts[first], ends[stop - 1]


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches, cut where their texts exceed :data:`PART_BYTES`."""
    for batch in batches:
        part = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy()) // PART_BYTES
        edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(batch)]
        yield from (batch.slice(a, b - a) for a, b in zip(edges, edges[1:]))


def _sampled_buckets(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in _parts(batches):
        found = [np.zeros(0, np.uint32)]
        for text in batch["text"]:
            split = (text.as_py() or b"").split()
            if len(split) >= window:
                found.append(stretches(b" ".join(split), len(split), window)[0].astype(np.uint32))
        buckets, counts = np.unique(np.concatenate(found), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(buckets.astype(np.int64)), pa.array(counts.astype(np.int64))], ["bucket", "n"])


def crowded_buckets(rows: DataFrame, window: int) -> np.ndarray:
    """Buckets that would get too many stretches for one task, from rows with ``doc`` and ``text``."""
    found = (rows.where(F.pmod(F.xxhash64("doc"), F.lit(SAMPLED)) == 0)
             .mapInArrow(lambda b: _sampled_buckets(b, window), "bucket long, n long")
             .groupBy("bucket").agg(F.sum("n").alias("n")).where(F.col("n") * SAMPLED >= CROWDED_STRETCHES).collect())
    return np.array(sorted(r.bucket for r in found), np.uint32)


def _single_windows(batches: Iterator[pa.RecordBatch], window: int, crowded: np.ndarray) -> Iterator[pa.RecordBatch]:
    """``(doc, start, window)`` of all windows in crowded buckets; ``window`` is a digest of its words."""
    for batch in _parts(batches):
        docs, starts, digests = array("q"), array("i"), []
        for doc, text in zip(batch["doc"].to_pylist(), batch["text"]):
            split = (text.as_py() or b"").split()
            if len(split) < window:
                continue
            bucket, first, stop, _, _ = stretches(b" ".join(split), len(split), window)
            chosen = np.isin(bucket.astype(np.uint32), crowded)
            for a, b in zip(first[chosen].tolist(), stop[chosen].tolist()):
                for i in range(a, b - window + 1):
                    docs.append(doc)
                    starts.append(i)
                    digests.append(hashlib.blake2b(b" ".join(split[i:i + window]), digest_size=16).digest())
        yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(docs, np.int64)), pa.array(np.frombuffer(starts, np.int32)),
                                          pa.array(digests, pa.binary())], ["doc", "start", "window"])


def _crowded_ranges(rows: DataFrame, window: int, crowded: np.ndarray) -> DataFrame:
    """Ranges of repeated words in crowded buckets."""
    windows = rows.mapInArrow(lambda b: _single_windows(b, window, crowded), "doc long, start int, window binary")
    first = windows.groupBy("window").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).where("first < last")
    return (windows.join(first, "window").where("first < doc")
            .select("doc", "start", (F.col("start") + window).alias("stop")))


def _travelling(batches: Iterator[pa.RecordBatch], window: int, groups: int, crowded: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Each batch's stretches outside crowded buckets, as one compressed table per group of buckets.

    A stretch that another document of the batch has too, with a smaller key, is
    settled: it travels without its words.
    """
    for batch in _parts(batches):
        buckets, docs, starts, stops = array("I"), array("q"), array("i"), array("i")
        packed: list[bytes] = []
        seen: dict[bytes, int] = {}
        for doc, text in zip(batch["doc"].to_pylist(), batch["text"]):
            split = (text.as_py() or b"").split()
            if len(split) < window:
                continue
            joined = b" ".join(split)
            found = stretches(joined, len(split), window)
            if len(crowded):
                sent = ~np.isin(found[0].astype(np.uint32), crowded)
                found = tuple(column[sent] for column in found)
            bucket, first, stop, begin, end = found
            for i, j in zip(begin.tolist(), end.tolist()):
                words = joined[i:j]
                known = seen.setdefault(words, len(packed))
                if known < len(packed):
                    if docs[known] < doc:
                        words = b""
                    elif docs[known] > doc:
                        packed[known], seen[words] = b"", len(packed)
                packed.append(words)
                docs.append(doc)
            buckets.frombytes(bucket.astype(np.uint32).tobytes())
            starts.frombytes(first.astype(np.int32).tobytes())
            stops.frombytes(stop.astype(np.int32).tobytes())
        del seen
        if packed:
            table = pa.table([pa.array(np.frombuffer(c, c.typecode)) for c in (buckets, docs, starts, stops)]
                             + [pa.array(packed, pa.large_binary())], schema=STRETCHES)
            yield from _by_group(table, groups)
            del table
            pa.default_memory_pool().release_unused()


def _by_group(table: pa.Table, groups: int) -> Iterator[pa.RecordBatch]:
    group = table["bucket"].to_numpy() % groups
    order = np.argsort(group, kind="stable")
    edges = np.concatenate(([0], np.flatnonzero(np.diff(group[order])) + 1, [len(order)]))
    table = table.take(pa.array(order))
    for a, b in zip(edges.tolist(), edges[1:].tolist()):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, STRETCHES, options=PACKED) as stream:
            stream.write_table(table[a:b].combine_chunks())
        yield pa.RecordBatch.from_arrays([pa.array([int(group[order[a]])], pa.int64()),
                                          pa.array([sink.getvalue().to_pybytes()], pa.binary())], ["group", "stretches"])


def _repeats(rows: list[tuple[int, int, bytes]], window: int) -> Iterator[tuple[int, int, int]]:
    """``(doc, start, stop)`` of words under windows that a smaller document has too."""
    first: dict[bytes, int] = {}
    placed = []
    for doc, start, packed in rows:
        ends = [i for i, c in enumerate(packed) if c == 32] + [len(packed)]
        begins = [0, *[e + 1 for e in ends[:-1]]]
        windows = [packed[a:b] for a, b in zip(begins, ends[window - 1:])]
        placed.append((doc, start, windows))
        for w in windows:
            if first.setdefault(w, doc) > doc:
                first[w] = doc
    for doc, start, windows in placed:
        begun = None
        for i, w in enumerate(windows):
            if first[w] < doc:
                begun = i if begun is None else begun
            elif begun is not None:
                yield doc, start + begun, start + i - 1 + window
                begun = None
        if begun is not None:
            yield doc, start + begun, start + len(windows) - 1 + window


def _meeting(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Ranges of repeated words, from all stretches of one group of buckets after another."""
    for rows in whole_groups(batches, ["group"]):
        pa.default_memory_pool().release_unused()
        table = pa.concat_tables(pa.ipc.open_stream(t.as_py()).read_all() for t in rows["stretches"])
        settled = pc.equal(pc.binary_length(table["packed"]), 0)
        yield from table.filter(settled).select(RANGES.names).combine_chunks().to_batches()
        table = table.filter(pc.invert(settled)).sort_by("bucket")
        edges = np.concatenate(([0], group_starts(table, ["bucket"]), [len(table)]))
        sizes = np.diff(edges)
        table = table.filter(pa.array(np.repeat(sizes > 1, sizes)))
        places = zip(*(table[c].to_pylist() for c in ("doc", "start", "packed")))
        found = [r for n in sizes[sizes > 1].tolist() for r in _repeats(list(islice(places, n)), window)]
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found), RANGES)], schema=RANGES)


def repeated_ranges(docs: DataFrame, window: int = 13, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc, ranges)``: word ranges under windows that start in a document with a smaller key too.

    Only documents with such words are listed.  Ranges may overlap.
    """
    if window < RUN_WORDS:
        raise ValueError(f"window must be at least {RUN_WORDS} words")
    groups = GROUPS_PER_PARTITION * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = (docs.where(F.col(key).isNotNull())
            .select(F.col(key).cast("long").alias("doc"), F.col(text).cast("binary").alias("text")))
    crowded = crowded_buckets(rows, window)
    ranges = (rows.mapInArrow(lambda b: _travelling(b, window, groups, crowded), "group long, stretches binary")
              .repartition("group").sortWithinPartitions("group")
              .mapInArrow(lambda b: _meeting(b, window), "doc long, start int, stop int"))
    if len(crowded):
        ranges = ranges.unionByName(_crowded_ranges(rows, window, crowded))
    return ranges.groupBy("doc").agg(F.collect_set(F.struct("start", "stop")).alias("ranges"))


def without_repeats(docs: DataFrame, window: int = 13, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, n_words, n_removed, kept_sha256)`` after removing repeated words, one row per row.

    A word goes when a window of ``window`` words over it also starts in a
    document with a smaller key; the input alone decides, not what is left of it.
    Kept words are joined by single spaces for the digest.  Null texts have no
    words; rows with a null key keep all words.  Rows that share a key must share
    their text.
    """
    return (_with_ranges(docs.select(F.col(key).alias(key), F.col(text).alias("text")), window, key, "text")
            .select(key, _kept_digest(F.col("text"), F.col("ranges")).alias("made")).select(key, "made.*"))


def _with_ranges(docs: DataFrame, window: int, key: str, text: str) -> DataFrame:
    ranges = repeated_ranges(docs, window, key, text).withColumnRenamed("doc", key)
    return docs.join(ranges, key, "left")


def kept_words(text: bytes | None, ranges: list[dict] | None) -> tuple[int, list[bytes]]:
    """Number of words, and the words outside all ranges."""
    words = (text or b"").split()
    if not ranges:
        return len(words), words
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, [r["start"] for r in ranges], 1)
    np.add.at(change, [r["stop"] for r in ranges], -1)
    keep = np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()
    return len(words), [words[i] for i in keep]


DIGEST = "struct<n_words: long, n_removed: long, kept_sha256: string>"


def _kept_digest(text: F.Column, ranges: F.Column) -> F.Column:
    @F.arrow_udf(DIGEST)
    def digest(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        rows = []
        for t, r in zip(texts, ranges):
            n, kept = kept_words(t.as_py(), r.as_py())
            rows.append({"n_words": n, "n_removed": n - len(kept), "kept_sha256": hashlib.sha256(b" ".join(kept)).hexdigest()})
        return pa.array(rows, pa.struct([("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept_sha256", pa.string())]))

    return digest(text.cast("binary"), ranges)
