"""Find benchmark items that stand in training texts, in any order of their parts.

Greedy string tiling: word groups that a document and an item share are the seeds, found by their
Karp-Rabin hashes. The longest run of seeds is marked as a tile, then the longest among the words that are still
free, and so on; an item has leaked if its tiles cover enough of its words. Since tiles may
come in any order, a passage whose sentences were swapped is still found.

The items are dealt into blocks of a bounded number of words. One block at a time goes to every task, and the
documents are read once per block; they are never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.ragged import LOWER, byte_range_hashes, covered, flat_text, ragged_ranges, range_hashes, slices, split_words, window_starts

#: Words of benchmark items that are sent to every task at a time (32 bytes each).
BLOCK_WORDS = 2_000_000
#: Pairs of equal seeds in a text and an item that are held at once. Texts that repeat themselves have more, and are tiled without pairs.
MOST_PAIRS = 1_000_000
WORD = r"[^\x20\x09-\x0D]+"
OUT_SCHEMA = "doc_id long, item_id long, covered_words int, item_words int"


def _hashed(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flat_text(column)
    starts, ends, first = split_words(LOWER[data], offsets)
    return byte_range_hashes(LOWER[data], starts, ends), first


class Items:
    """One block of benchmark items: their seeds, sorted by hash."""

    def __init__(self, items: pa.Table, seed_words: int):
        self.ids = items["item_id"].to_pylist()
        words, first = _hashed(items["text"])
        self.words, self.first, self.sizes = words, first, np.diff(first)
        starts = window_starts(first, seed_words)
        hashes = range_hashes(words, starts, starts + seed_words)
        order = np.argsort(hashes, kind="stable")
        self.seeds = hashes[order]
        self.item = (np.searchsorted(first, starts, side="right") - 1)[order]
        self.place = (starts - first[self.item[np.argsort(order)]])[order] if len(starts) else starts


def tile(here: np.ndarray, there: np.ndarray, seed_words: int) -> int:
    """Words of an item that greedy tiling covers; ``here`` and ``there`` are the places of shared seeds in text and item."""
    total = 0
    while len(here):
        order = np.lexsort((here, here - there))
        here, there = here[order], there[order]
        new = np.r_[True, (np.diff(here) != 1) | (np.diff(there) != 1)]
        firsts = np.flatnonzero(new)
        lengths = np.diff(np.r_[firsts, len(here)])
        best = int(np.argmax(lengths))
        a, b, length = here[firsts[best]], there[firsts[best]], lengths[best] + seed_words - 1
        total += int(length)
        free = ((here + seed_words <= a) | (here >= a + length)) & ((there + seed_words <= b) | (there >= b + length))
        here, there = here[free], there[free]
    return total


def tile_repetitive(text: np.ndarray, item: np.ndarray, seed_words: int) -> int:
    """What ``tile`` returns, from the word hashes of text and item, in memory that grows with their lengths only.

    Each turn bisects for the longest run of free words that both have, by the Karp-Rabin hashes of all free runs of a length.
    """
    free_text, free_item = np.ones(len(text), dtype=bool), np.ones(len(item), dtype=bool)

    def runs(words: np.ndarray, free: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        sums = np.r_[0, np.cumsum(free)]
        starts = np.flatnonzero(sums[length:] - sums[:len(sums) - length] == length)
        return starts, range_hashes(words, starts, starts + length) if len(starts) else np.zeros(0, dtype=np.uint64)

    def shared(length: int) -> tuple[int, int] | None:
        there, item_hashes = runs(item, free_item, length)
        here, text_hashes = runs(text, free_text, length) if len(there) else (there, item_hashes)
        # Of equal runs, the first in the text and the last in the item: ties go to the smallest difference of places, as in ``tile``.
        values, first = np.unique(text_hashes, return_index=True)
        others, last = np.unique(item_hashes[::-1], return_index=True)
        _, i, j = np.intersect1d(values, others, assume_unique=True, return_indices=True)
        if not len(i):
            return None
        a, b = here[first[i]], there[::-1][last[j]]
        best = np.lexsort((a, a - b))[0]
        return int(a[best]), int(b[best])

    total, longest = 0, min(len(text), len(item))
    while True:
        known, found = seed_words - 1, None
        while known < longest:
            middle = (known + longest + 1) // 2
            if place := shared(middle):
                known, found = middle, place
            else:
                longest = middle - 1
        if not found:
            return total
        total += known
        free_text[found[0]:found[0] + known] = free_item[found[1]:found[1] + known] = False


def leaks(texts: pa.Array, items: Items, seed_words: int, coverage: float) -> Iterator[tuple[int, int, int]]:
    """Row, item and covered words of every leak in ``texts``."""
    data, offsets = flat_text(texts)
    for a, b in slices(offsets, 1 << 20):
        part = LOWER[data[offsets[a]:offsets[b]]]
        starts, ends, first = split_words(part, offsets[a:b + 1] - offsets[a])
        at = window_starts(first, seed_words)
        if not len(at) or not len(items.seeds):
            continue
        words = byte_range_hashes(part, starts, ends)
        hashes = range_hashes(words, at, at + seed_words)
        low = np.searchsorted(items.seeds, hashes)
        found = np.flatnonzero(items.seeds[np.minimum(low, len(items.seeds) - 1)] == hashes)
        doc = np.searchsorted(first, at[found], side="right") - 1
        for i, j in zip(*(np.searchsorted(doc, np.unique(doc), side=x) for x in ("left", "right"))):
            row, places = int(doc[i]), at[found[i:j]]
            # Different seeds of the text, the places of each, and all seeds of items that equal them, by item.
            values, which, here = np.unique(hashes[found[i:j]], return_inverse=True, return_counts=True)
            places, begins = places[np.argsort(which, kind="stable")], np.cumsum(here) - here
            low_d = np.searchsorted(items.seeds, values)
            there = np.searchsorted(items.seeds, values, side="right") - low_d
            seed, value = ragged_ranges(low_d, there), np.repeat(np.arange(len(values)), there)
            order = np.argsort(items.item[seed], kind="stable")
            seed, value = seed[order], value[order]
            heads = np.flatnonzero(np.diff(items.item[seed], prepend=-1))
            for x, y in zip(heads, np.r_[heads[1:], len(seed)]):
                k, place, own = int(items.item[seed[x]]), items.place[seed[x:y]], value[x:y]
                needed = coverage * items.sizes[k]
                if (y - x) * seed_words < needed or covered(place, seed_words, int(items.sizes[k])).sum() < needed:
                    continue  # tiles lie within the shared seeds
                if here[own].sum() <= MOST_PAIRS:
                    n = tile(places[ragged_ranges(begins[own], here[own])], np.repeat(place, here[own]), seed_words)
                else:
                    n = tile_repetitive(words[first[row]:first[row + 1]], items.words[items.first[k]:items.first[k + 1]], seed_words)
                if n >= needed:
                    yield a + row, k, n


def blocks(benchmark: DataFrame, seed_words: int) -> Iterator[Items]:
    """All items, in blocks of about ``BLOCK_WORDS`` words."""
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text")).where("text is not null")
    size = items.agg(F.sum(F.regexp_count("text", F.lit(WORD)))).first()[0] or 0
    count = max(1, math.ceil(size / BLOCK_WORDS))
    for i in range(count):
        yield Items(items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(count)) == i).toArrow(), seed_words)


def find_leaks(docs: DataFrame, benchmark: DataFrame, seed_words: int = 5, coverage: float = 0.6) -> DataFrame:
    """One row per document and benchmark item of which ``coverage`` or more stands in the document.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``; other columns are ignored. Words are compared
    with A-Z in lower case. Returns ``doc_id``, ``item_id``, ``covered_words`` and ``item_words``. Tiles have ``seed_words`` words at least, so
    shorter items are never found; neither are NULL or empty texts. Repeated rows and items each return their own rows.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))

    def scan(items: Items):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                row, item, covered = (np.array(x, dtype=np.int64) for x in zip(*leaks(batch["text"], items, seed_words, coverage), *[(0, 0, 0)]))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(pa.array(row[:-1])), pa.array([items.ids[k] for k in item[:-1]], pa.int64()),
                     pa.array(covered[:-1], pa.int32()), pa.array(items.sizes[item[:-1]] if len(items.sizes) else [], pa.int32())],
                    ["doc_id", "item_id", "covered_words", "item_words"])
        return run

    found = None
    for items in blocks(benchmark, seed_words):
        part = rows.mapInArrow(scan(items), OUT_SCHEMA)
        found = part if found is None else found.unionByName(part)
    return found


def drop_leaked(docs: DataFrame, benchmark: DataFrame, seed_words: int = 5, coverage: float = 0.6) -> DataFrame:
    """``docs`` with all their columns, without the rows in which ``find_leaks`` finds an item."""
    def scan(items: Items):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = np.ones(len(batch), dtype=bool)
                clean[[row for row, _, _ in leaks(batch["text"], items, seed_words, coverage)]] = False
                yield batch.filter(pa.array(clean))
        return run

    for items in blocks(benchmark, seed_words):
        docs = docs.mapInArrow(scan(items), docs.schema)
    return docs
