"""Remove every passage of a given number of words that occurs more than once.

Each window of ``width`` consecutive words has a Rabin-Karp hash; windows whose hash
is counted more than once over all documents are repeats, and overlapping ones
merge into maximal removal intervals. All copies go, the first one too.

Most windows of most texts occur once. Each window is therefore first known by the
smallest hash among its short word groups: equal windows have equal smallest groups,
so a window whose smallest group occurs nowhere else can't be repeated, and
only the others' hashes are counted.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from touchline.llm import sightings
from touchline.llm.ragged import covered, range_hashes, sliding_min, window_starts
from touchline.llm.sightings import Words

#: Words of the short groups that tell which windows can't be repeated.
GROUP_WORDS = 8

OUT_SCHEMA = "doc_id long, text string, n_words long, n_removed long"


def _groups(words: Words, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Window starts, the smallest group hash of each, and the hashes of all places that are smallest in some window."""
    size = min(GROUP_WORDS, width)
    starts = window_starts(words.first, width)
    if not len(starts):
        return starts, np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.uint64)
    at = np.arange(len(words.hashes) - size + 1)
    groups = range_hashes(words.hashes, at, at + size)
    span = width - size + 1
    smallest = sliding_min(groups, span)[starts]
    # A place is smallest in some window if the largest of those windows' minima is its own hash.
    inverse = np.full(len(groups) + span - 1, np.uint64(0xFFFFFFFFFFFFFFFF))
    inverse[starts + span - 1] = ~smallest
    return starts, smallest, groups[~sliding_min(inverse, span) == groups]


def _anchors(docs: pa.Table, width: int, buckets: int) -> pa.Table:
    chunk = docs["chunk"][0].as_py()
    _, _, places = _groups(Words(docs), width)
    return sightings.parcels(chunk, *np.unique(sightings.short_keys(places, buckets), return_counts=True), buckets)


def _candidates(docs: pa.Table, answers: pa.Table, width: int, buckets: int) -> pa.Table:
    if not docs.num_rows or not answers.num_rows:
        return sightings.parcels(0, np.zeros(0, dtype=np.uint64), np.zeros(0), buckets)
    chunk = docs["chunk"][0].as_py()
    words = Words(docs)
    starts, smallest, places = _groups(words, width)
    distinct = np.unique(sightings.short_keys(places, buckets))
    starts = starts[sightings.level_of(sightings.short_keys(smallest, buckets), distinct, answers) > 0]
    hashes = range_hashes(words.hashes, starts, starts + width)
    return sightings.parcels(chunk, *np.unique(hashes, return_counts=True), buckets, whole=True)


def _cut(docs: pa.Table, answers: pa.Table, width: int) -> pa.Table:
    words = Words(docs)
    starts = window_starts(words.first, width)
    repeated = np.sort(np.frombuffer(b"".join(answers["keys"].to_pylist()), dtype=np.uint64))
    if len(starts) and len(repeated):
        hashes = range_hashes(words.hashes, starts, starts + width)
        starts = starts[repeated[np.minimum(np.searchsorted(repeated, hashes), len(repeated) - 1)] == hashes]
    else:
        starts = starts[:0]
    keep = ~covered(starts, width, len(words.hashes))
    n_words = np.diff(words.first)
    kept_before = np.r_[0, np.cumsum(keep)]
    n_kept = kept_before[words.first[1:]] - kept_before[words.first[:-1]]
    # Kept words with one blank between them: each but a document's last takes the byte after it along.
    last = np.zeros(len(keep), dtype=bool)
    at = np.flatnonzero(keep)
    last[at[kept_before[words.first[1:]][n_kept > 0] - 1]] = True
    data = words.data.copy()
    data[words.ends[keep & ~last]] = 32
    steps = np.zeros(len(data) + 1, dtype=np.int8)
    steps[words.starts[keep]] += 1
    steps[(words.ends + ~last)[keep]] -= 1
    taken = np.cumsum(steps[:-1], dtype=np.int8).astype(bool)
    offsets = np.r_[0, np.cumsum(taken)][words.offsets]
    text = pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int64).tobytes()), pa.py_buffer(data[taken].tobytes())])
    return pa.table({"doc_id": words.docs["doc_id"], "text": text.cast(pa.string()), "n_words": pa.array(n_words, pa.int64()),
                     "n_removed": pa.array(n_words - n_kept, pa.int64())})


def remove_repeated_passages(docs: DataFrame, width: int = 35) -> DataFrame:
    """Each document without the words that lie in a repeated window of ``width`` words.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns, per row of ``docs``:
    ``doc_id``, ``text`` (the kept words, one blank between them), ``n_words`` and ``n_removed``.
    A window is repeated if the same word sequence also starts anywhere else, in the same or another
    row; rows that repeat as a whole count as copies of each other. NULL and empty texts
    have no words and return an empty text; an empty table returns no rows.
    """
    chunks = sightings.chunk_count(docs)
    buckets = max(16, chunks // 2)
    dealt = sightings.in_chunks(docs, chunks)
    anchors = dealt.groupBy("chunk").applyInArrow(lambda t: _anchors(t, width, buckets), sightings.COUNTS_SCHEMA)
    windows = dealt.groupBy("chunk").cogroup(sightings.levels(anchors).groupBy("chunk")).applyInArrow(
        lambda t, a: _candidates(t, a, width, buckets), sightings.COUNTS_SCHEMA)
    return dealt.groupBy("chunk").cogroup(sightings.repeated(windows).groupBy("chunk")).applyInArrow(
        lambda t, a: _cut(t, a, width), OUT_SCHEMA)
