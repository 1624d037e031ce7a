"""Remove every stretch of text that already stands in an earlier document.

The method is the longest-previous-factor array: with all suffixes in order, the
nearest neighbours before and after a suffix that belong to a smaller document
share the longest prefix with it that any earlier document has. Only the first ``width`` bytes
matter, so suffixes are ordered by these and, among equal ones, by document. A
suffix has an earlier match if its longest previous factor has ``width`` bytes.

No task can hold all suffixes. Each is dealt out by the smallest hash among the
short byte groups in its first ``width`` bytes, which equal prefixes share; a run of
neighbouring suffixes with the same smallest group travels as one string. Two filters
come first: a group that only one document holds has no match, and where all
strings of a group are the same, the smallest document settles it without sorting.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from touchline.llm import sightings
from touchline.llm.ragged import byte_range_hashes, covered, flat_text, mix, ragged_ranges, slices, sliding_min

#: Bytes of the short groups; 16 are read as two integers.
GROUP_BYTES = 16

STRINGS_SCHEMA = ("chunk int, bucket int, strings binary, sizes binary, docs binary, groups binary, "
                  "places binary, same_as binary, later binary")
MATCHES_SCHEMA = "chunk int, bucket int, places binary, sizes binary, matched binary"
OUT_SCHEMA = "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long"


class Runs:
    """Neighbouring suffixes of a chunk that share their smallest group: first and last start, group and document."""

    def __init__(self, docs: pa.Table, width: int):
        self.docs, self.ids = sightings.ordered(docs)
        self.data, self.offsets = flat_text(self.docs["text"])
        parts = [self._runs(a, b, width) for a, b in slices(self.offsets, sightings.SLICE_BYTES)]
        self.starts, self.stops, self.groups, self.doc = (np.concatenate(x) for x in zip(*parts))

    def _runs(self, a: int, b: int, width: int) -> tuple[np.ndarray, ...]:
        at, offsets = self.offsets[a], self.offsets[a:b + 1] - self.offsets[a]
        size = int(offsets[-1])
        if size < width:
            return tuple(np.zeros(0, dtype=x) for x in (np.int64, np.int64, np.uint64, np.int64))
        raw = np.ascontiguousarray(self.data[at:at + size])
        eight = np.ndarray(size - 7, dtype="<u8", buffer=raw, strides=(1,))
        groups = mix(eight[:-8] * np.uint64(0x9E3779B97F4A7C15) ^ mix(eight[8:]))
        smallest = sliding_min(groups, width - GROUP_BYTES + 1)
        edge = np.zeros(len(smallest), dtype=bool)
        edge[1:] = smallest[1:] != smallest[:-1]
        cuts = np.concatenate([offsets[:-1], np.maximum(offsets[1:] - width + 1, offsets[:-1])])
        edge[cuts[cuts < len(edge)]] = True
        starts = np.flatnonzero(edge)
        stops = np.r_[starts[1:], len(edge)]
        doc = np.searchsorted(offsets, starts, side="right") - 1
        own = starts + width <= offsets[doc + 1]
        return starts[own] + at, stops[own] + at, smallest[starts[own]], doc[own] + a


def _groups(docs: pa.Table, width: int, buckets: int) -> pa.Table:
    chunk, runs = docs["chunk"][0].as_py(), Runs(docs, width)
    return sightings.parcels(chunk, *np.unique(sightings.short_keys(runs.groups, buckets), return_counts=True), buckets)


def _strings(docs: pa.Table, answers: pa.Table, width: int, buckets: int) -> pa.Table:
    """The chunk's distinct strings with a shared group, each with its smallest document, by bucket."""
    rows: list[dict] = []
    if docs.num_rows and answers.num_rows:
        chunk, runs = docs["chunk"][0].as_py(), Runs(docs, width)
        keys = sightings.short_keys(runs.groups, buckets)
        shared = np.flatnonzero(sightings.level_of(keys, np.unique(keys), answers) > 0)
        starts, ends = runs.starts[shared], runs.stops[shared] + width - 1
        hashes = np.empty(len(shared), dtype=np.uint64)
        for a, b in slices(runs.offsets, sightings.SLICE_BYTES):
            low, high = runs.offsets[a], runs.offsets[b]
            i, j = np.searchsorted(starts, [low, high])
            if i < j:
                hashes[i:j] = byte_range_hashes(runs.data[low:high], starts[i:j] - low, ends[i:j] - low)
        keys, ids = keys[shared], runs.ids[runs.doc[shared]]
        order = np.lexsort((starts, hashes, keys))
        new = np.r_[True, (hashes[order][1:] != hashes[order][:-1]) | (keys[order][1:] != keys[order][:-1])] \
            if len(order) else np.zeros(0, dtype=bool)
        string = np.cumsum(new) - 1
        first = order[new]
        owner = (keys[first] >> np.uint64(32)).astype(np.int64)
        raw = runs.data.tobytes()
        for i, j in zip(*sightings.bounds(owner)):
            at, u = order[slice(*np.searchsorted(string, [i, j]))], first[i:j]
            same = string[np.searchsorted(string, i): np.searchsorted(string, j)] - i
            rows.append({
                "chunk": chunk, "bucket": int(owner[i]), "strings": b"".join([raw[s:e] for s, e in zip(starts[u], ends[u])]),
                "sizes": (ends[u] - starts[u]).astype(np.uint32).tobytes(), "docs": ids[u].tobytes(),
                "groups": keys[u].astype(np.uint32).tobytes(), "places": starts[at].astype(np.uint32).tobytes(),
                "same_as": same.astype(np.uint32).tobytes(), "later": (ids[at] > ids[u][same]).tobytes()})
    kinds = [("chunk", pa.int32()), ("bucket", pa.int32())] + [(x.split()[0], pa.binary()) for x in STRINGS_SCHEMA.split(", ")[2:]]
    return pa.Table.from_pylist(rows, schema=pa.schema(kinds))


def previous_smaller(values: np.ndarray) -> np.ndarray:
    """For each place the nearest one before it with a smaller value, or -1. A place whose candidate isn't smaller goes on to that one's own candidate."""
    before = np.arange(-1, len(values) - 1)
    at = np.arange(1, len(values))
    while len(at := at[(before[at] >= 0) & (values[before[at]] >= values[at])]):
        before[at] = before[before[at]]
    return before


def longest_previous(data: np.ndarray, starts: np.ndarray, docs: np.ndarray, width: int) -> np.ndarray:
    """Longest-previous-factor array: how many of the ``width`` bytes from each start also begin somewhere in a smaller document.

    The starts are put in suffix order, equal ones by document. Of all suffixes of smaller documents, the nearest before and the nearest
    after a suffix have most in common with it.
    """
    if not len(starts):
        return np.zeros(0, dtype=np.int64)
    prefixes = np.lib.stride_tricks.sliding_window_view(data, width)[starts]
    order = np.argsort(docs, kind="stable")
    order = order[np.argsort(np.ascontiguousarray(prefixes).view(f"S{width}").ravel()[order], kind="stable")]
    ranked, owner = prefixes[order], docs[order]
    longest = np.zeros(len(starts), dtype=np.int64)
    for near in (previous_smaller(owner), len(owner) - 1 - previous_smaller(owner[::-1])[::-1]):
        # What matches in whole needn't be compared with its other neighbour.
        at = np.flatnonzero((near >= 0) & (near < len(owner)) & (longest < width))
        differs = ranked[at] != ranked[near[at]]
        longest[at] = np.maximum(longest[at], np.where(differs.any(axis=1), differs.argmax(axis=1), width))
    out = np.empty(len(starts), dtype=np.int64)
    out[order] = longest
    return out


def _match(rows: pa.Table, width: int) -> pa.Table:
    """For every string of a bucket, which of its starts have an earlier match."""
    def flat(name: str, kind: type) -> np.ndarray:
        return np.frombuffer(b"".join(rows[name].to_pylist()), dtype=kind)

    data, docs, groups = flat("strings", np.uint8), flat("docs", np.int64), flat("groups", np.uint32)
    sizes = flat("sizes", np.uint32).astype(np.int64)
    offsets = np.r_[0, np.cumsum(sizes)]
    hashes = np.empty(len(sizes), dtype=np.uint64)
    for a, b in slices(offsets, sightings.SLICE_BYTES):
        low = offsets[a]
        hashes[a:b] = byte_range_hashes(data[low:offsets[b]], offsets[a:b] - low, offsets[a + 1:b + 1] - low)
    order = np.lexsort((docs, hashes, groups))
    new = np.r_[True, (hashes[order][1:] != hashes[order][:-1]) | (groups[order][1:] != groups[order][:-1])]
    first = order[new]
    string = np.empty(len(order), dtype=np.int64)
    string[order] = np.cumsum(new) - 1
    in_group = np.unique(groups[first], return_inverse=True, return_counts=True)
    mixed = np.flatnonzero(in_group[2][in_group[1]] > 1)
    counts = sizes - width + 1
    # Groups with several strings, a bounded number of starts at a time; a group stays together.
    begins = np.r_[0, np.cumsum(counts[first])]
    matched = np.zeros(begins[-1], dtype=bool)
    cuts = np.r_[True, groups[first[mixed]][1:] != groups[first[mixed]][:-1]] if len(mixed) else np.zeros(0, dtype=bool)
    heads = np.r_[np.flatnonzero(cuts), len(mixed)]
    load = np.r_[0, np.cumsum(counts[first[mixed]])][heads]
    for a, b in slices(load, 1 << 18):
        some = mixed[heads[a]:heads[b]]
        u = first[some]
        matched[ragged_ranges(begins[some], counts[u])] = longest_previous(
            data, ragged_ranges(offsets[u], counts[u]), np.repeat(docs[u], counts[u]), width) == width
    # Every string takes the result of its smallest document; a larger one has all its starts matched there.
    out = matched[ragged_ranges(begins[string], counts)] | np.repeat(docs > docs[first[string]], counts)
    ends = np.cumsum([len(x) // 4 for x in rows["sizes"].to_pylist()])
    result = {k: [] for k in ("places", "sizes", "matched")}
    starts = np.r_[0, np.cumsum(counts)]
    for i, (low, high) in enumerate(zip(np.r_[0, ends[:-1]], ends)):
        same = np.frombuffer(rows["same_as"][i].as_py(), dtype=np.uint32).astype(np.int64) + low
        later = np.frombuffer(rows["later"][i].as_py(), dtype=bool)
        bits = out[ragged_ranges(starts[same], counts[same])] | np.repeat(later, counts[same])
        result["places"].append(rows["places"][i].as_py())
        result["sizes"].append(counts[same].astype(np.uint32).tobytes())
        result["matched"].append(np.packbits(bits).tobytes())
    return pa.table({"chunk": rows["chunk"], "bucket": rows["bucket"], **{k: pa.array(v, pa.binary()) for k, v in result.items()}})


def _cut(docs: pa.Table, answers: pa.Table, width: int) -> pa.Table:
    docs, _ = sightings.ordered(docs)
    data, offsets = flat_text(docs["text"])
    found = [np.zeros(0, dtype=np.int64)]
    for row in answers.select(["places", "sizes", "matched"]).to_pylist():
        sizes = np.frombuffer(row["sizes"], dtype=np.uint32).astype(np.int64)
        starts = ragged_ranges(np.frombuffer(row["places"], dtype=np.uint32).astype(np.int64), sizes)
        found.append(starts[np.unpackbits(np.frombuffer(row["matched"], dtype=np.uint8), count=len(starts)).astype(bool)])
    gone = covered(np.concatenate(found), width, len(data))
    begins = gone.copy()
    begins[1:] &= ~gone[:-1]
    edge = offsets[:-1][offsets[:-1] < len(data)]
    begins[edge] = gone[edge]
    def total(flags: np.ndarray) -> np.ndarray:
        return np.diff(np.r_[0, np.cumsum(flags)][offsets])

    n_removed, n_bytes = total(gone), np.diff(offsets)
    kept = np.r_[0, np.cumsum(n_bytes - n_removed)].astype(np.int64)
    left = pa.Array.from_buffers(pa.large_binary(), len(docs), [None, pa.py_buffer(kept.tobytes()), pa.py_buffer(data[~gone].tobytes())])
    return pa.table({"doc_id": docs["doc_id"], "kept": left.cast(pa.binary()), "n_bytes": pa.array(n_bytes, pa.int64()),
                     "n_removed": pa.array(n_removed, pa.int64()), "n_spans": pa.array(total(begins), pa.int64())})


def remove_earlier_copies(docs: DataFrame, width: int = 50) -> DataFrame:
    """Each document without the bytes that lie in a string of ``width`` bytes that an earlier document also holds.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns, per row of ``docs``: ``doc_id``,
    ``kept`` (the remaining bytes, which may cut a character), ``n_bytes``, ``n_removed`` and ``n_spans``
    (maximal removed stretches). Earlier means a smaller ``doc_id``; NULL ids come last. Rows with the same id
    never take from each other, so a repeated row is treated like the first. Strings are compared on the input,
    not on what is left. NULL and empty texts have no bytes; an empty table returns no rows. ``width`` is at least 16.
    """
    chunks = sightings.chunk_count(docs)
    buckets = max(16, chunks)
    dealt = sightings.in_chunks(docs, chunks)
    groups = dealt.groupBy("chunk").applyInArrow(lambda t: _groups(t, width, buckets), sightings.COUNTS_SCHEMA)
    strings = dealt.groupBy("chunk").cogroup(sightings.levels(groups).groupBy("chunk")).applyInArrow(
        lambda t, a: _strings(t, a, width, buckets), STRINGS_SCHEMA)
    matches = strings.groupBy("bucket").applyInArrow(lambda t: _match(t, width), MATCHES_SCHEMA)
    return dealt.groupBy("chunk").cogroup(matches.groupBy("chunk")).applyInArrow(lambda t, a: _cut(t, a, width), OUT_SCHEMA)
