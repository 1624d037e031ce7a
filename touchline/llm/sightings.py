"""Which values occur elsewhere: the counting step shared by the duplicate finders.

Documents are dealt into *chunks* of a few megabytes of text. A chunk sends each
distinct value that it holds (a hash of an n-gram or a window) once, with its count,
to the *bucket* of that value; the bucket adds up the counts of all chunks and
answers every chunk with one byte per value. Values travel as packed arrays,
one row per chunk and bucket. A value that a third of all documents hold costs each
chunk one entry, so no bucket grows with the number of copies.

A chunk is read again for each step, from the same shuffle, and puts its
documents in a fixed order first, so that every step sees the same arrays. Nothing
is kept between steps: a lost executor's chunks are simply computed again.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.ragged import LOWER, byte_range_hashes, flat_text, mix, slices, split_words

#: Text that one task holds at a time, in bytes.
CHUNK_BYTES = 8 << 20
#: Text for which intermediate arrays are made at a time, in bytes.
SLICE_BYTES = 1 << 20

COUNTS_SCHEMA = "chunk int, bucket int, keys binary, counts binary"
LEVELS_SCHEMA = "chunk int, bucket int, levels binary"

_LAST = np.iinfo(np.int64).max


def chunk_count(docs: DataFrame) -> int:
    """How many chunks of ``CHUNK_BYTES`` the texts need."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(16, math.ceil(size / CHUNK_BYTES))


def in_chunks(docs: DataFrame, chunks: int) -> DataFrame:
    """``doc_id`` and ``text``, dealt into chunks by a hash of both."""
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.withColumn("chunk", F.pmod(F.xxhash64("doc_id", "text"), F.lit(chunks)).cast("int")) \
        .repartition(chunks, "chunk")


def ordered(docs: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """A chunk's documents by id, NULL last, then text; and their ids, NULL as the largest number."""
    docs = docs.take(pc.sort_indices(docs, sort_keys=[("doc_id", "ascending"), ("text", "ascending")]))
    return docs, docs["doc_id"].fill_null(_LAST).to_numpy()


def word_slices(data: np.ndarray, offsets: np.ndarray, lower: bool = False) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """The words of some documents, a slice of the documents at a time.

    Gives the slice's first byte, start and end of each word from there on, for each document the offset of its first word, and the words' hashes.
    """
    for a, b in slices(offsets, SLICE_BYTES):
        at = offsets[a]
        text = data[at:offsets[b]]
        if lower:
            text = LOWER[text]
        starts, ends, first = split_words(text, offsets[a:b + 1] - at)
        yield at, starts, ends, first, byte_range_hashes(text, starts, ends)


class Words:
    """The words of a chunk's documents: their hashes, and for each document the offset of its first word."""

    def __init__(self, docs: pa.Table):
        self.docs, self.ids = ordered(docs)
        self.data, self.offsets = flat_text(self.docs["text"])
        starts, ends, hashes, firsts, seen = [], [], [], [], 0
        for at, s, e, first, h in word_slices(self.data, self.offsets):
            starts.append(s + at), ends.append(e + at), hashes.append(h)
            firsts.append(first[:-1] + seen)
            seen += len(s)
        self.starts, self.ends, self.hashes = np.concatenate(starts), np.concatenate(ends), np.concatenate(hashes)
        self.first = np.r_[np.concatenate(firsts), seen]


def bucket_of(hashes: np.ndarray, buckets: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)


def short_keys(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Bucket and low 32 bits of each hash: enough for a filter, at half the bytes.

    The hashes may be the smallest of many, and so nearly all low; mixed once more, they fill all buckets alike.
    """
    hashes = mix(hashes)
    return (bucket_of(hashes, buckets) << np.uint64(32)) | (hashes & np.uint64(0xFFFFFFFF))


def bounds(owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last (exclusive) index of each run of equal values."""
    if not len(owner):
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    firsts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
    return firsts, np.r_[firsts[1:], len(owner)]


def parcels(chunk: int, keys: np.ndarray, counts: np.ndarray, buckets: int, whole: bool = False) -> pa.Table:
    """One row per bucket of a chunk's sorted distinct keys, with their counts.

    ``keys`` are short keys, or whole 64-bit hashes if ``whole``.
    """
    owner = (bucket_of(keys, buckets) if whole else keys >> np.uint64(32)).astype(np.int64)
    firsts, lasts = bounds(owner)
    low, count = keys if whole else keys.astype(np.uint32), np.minimum(counts, 255).astype(np.uint8)
    return pa.table({
        "chunk": pa.array(np.full(len(firsts), chunk), pa.int32()),
        "bucket": pa.array(owner[firsts], pa.int32()),
        "keys": pa.array([low[a:b].tobytes() for a, b in zip(firsts, lasts)], pa.binary()),
        "counts": pa.array([count[a:b].tobytes() for a, b in zip(firsts, lasts)], pa.binary()),
    })


def _totals(rows: pa.Table, kind: type) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All keys of a bucket, the count of each over all chunks, and where each chunk's keys end."""
    counts = rows["counts"].to_pylist()
    flat = np.frombuffer(b"".join(rows["keys"].to_pylist()), dtype=kind)
    order = np.argsort(flat, kind="stable")
    ranked = flat[order]
    group = np.cumsum(np.r_[False, ranked[1:] != ranked[:-1]])
    total = np.bincount(group, weights=np.frombuffer(b"".join(counts), dtype=np.uint8)[order].astype(np.float64))
    out = np.empty(len(flat))
    out[order] = total[group]
    return flat, out, np.cumsum([len(x) for x in counts])


def _levels(rows: pa.Table) -> pa.Table:
    """For each key of each chunk: 0 if it was counted once in all, else a step that grows with the logarithm of its count."""
    _, total, ends = _totals(rows, np.uint32)
    level = np.minimum(np.ceil(4 * np.log2(total)), 255).astype(np.uint8)
    return pa.table({"chunk": rows["chunk"], "bucket": rows["bucket"],
                     "levels": pa.array([x.tobytes() for x in np.split(level, ends[:-1])], pa.binary())})


def _repeated(rows: pa.Table) -> pa.Table:
    """Those of each chunk's keys that were counted more than once in all."""
    keys, total, ends = _totals(rows, np.uint64)
    again = total > 1
    parts = [k[a].tobytes() for k, a in zip(np.split(keys, ends[:-1]), np.split(again, ends[:-1]))]
    return pa.table({"chunk": rows["chunk"], "bucket": rows["bucket"], "keys": pa.array(parts, pa.binary())})


def levels(counted: DataFrame) -> DataFrame:
    """Answer every chunk's parcels; see ``parcels`` and ``level_of``."""
    return counted.groupBy("bucket").applyInArrow(_levels, LEVELS_SCHEMA)


def repeated(counted: DataFrame) -> DataFrame:
    """Send every chunk back the whole hashes that occur more than once, in it or elsewhere."""
    return counted.groupBy("bucket").applyInArrow(_repeated, "chunk int, bucket int, keys binary")


def level_of(keys: np.ndarray, distinct: np.ndarray, answers: pa.Table) -> np.ndarray:
    """The level of each short key, given the chunk's sorted distinct keys and the answers for them."""
    order = np.argsort(answers["bucket"].to_numpy(), kind="stable")
    parts = answers["levels"].to_pylist()
    level = np.frombuffer(b"".join(parts[i] for i in order), dtype=np.uint8)
    return level[np.searchsorted(distinct, keys)]
