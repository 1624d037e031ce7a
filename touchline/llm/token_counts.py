"""Count the tokens of texts under a piece vocabulary, without encoding them.

The vocabulary's merges are applied to many short character sequences at once,
held as one ragged array: in each step every sequence merges its own lowest-rank
pair, wherever that occurs in it, until no sequence has a pair left. What remains is
counted. Texts repeat their words, so each distinct word of a task is worked on once.

Texts are cut between two characters that no piece holds side by side, since no merge can cross
there. Characters that the vocabulary lacks count one token per UTF-8 byte.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.ragged import byte_range_hashes, flat_text, ragged_ranges, slices

#: The vocabulary's own mark for a blank.
BLANK = "▁"
#: Distinct words that a task remembers before it starts anew.
REMEMBERED = 2_000_000
NONE = np.iinfo(np.int32).max
OUT_SCHEMA = "doc_id long, n_bytes long, n_tokens long"


class Merges:
    """Merge tables of a piece vocabulary, as sorted arrays."""

    def __init__(self, pieces: list[str], scores: list[float]):
        ids = {p: i for i, p in enumerate(pieces)}
        singles = sorted((ord(p), i) for p, i in ids.items() if len(p) == 1)
        self.chars, self.char_ids = (np.array(x, dtype=np.int64) for x in zip(*singles))
        rank = np.empty(len(pieces), dtype=np.int64)
        rank[np.argsort([-s for s in scores], kind="stable")] = np.arange(len(pieces))
        rows, beside = [], set()
        for piece, i in ids.items():
            if len(piece) > 1 and set(piece) != {BLANK}:
                beside.update(zip(piece, piece[1:]))
                rows += [(ids[piece[:k]] << 32 | ids[piece[k:]], rank[i], i) for k in range(1, len(piece))
                         if piece[:k] in ids and piece[k:] in ids]
        self.pairs, self.ranks, self.merged = (np.array(x, dtype=np.int64) for x in zip(*sorted(rows)))
        self.beside = np.array(sorted(ord(a) << 32 | ord(b) for a, b in beside), dtype=np.int64)
        self.blank = ids[BLANK]
        self.blanks = self._blank_runs({len(p) for p in ids if set(p) == {BLANK}})

    @staticmethod
    def _blank_runs(sizes: set[int]) -> np.ndarray:
        """Tokens of 0, 1, ... blanks up to the longest blank piece; these merge last, and from the left."""
        out = [0]
        for n in range(1, max(sizes) + 1):
            run, at = [1] * n, 0
            while at + 1 < len(run):
                if run[at] + run[at + 1] in sizes:
                    run[at:at + 2] = [run[at] + run[at + 1]]
                    at = 0
                else:
                    at += 1
            out.append(len(run))
        return np.array(out)

    def count(self, text: str, ends: np.ndarray) -> np.ndarray:
        """Tokens of each stretch of ``text``; ``ends`` are their last characters (exclusive)."""
        points = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32).astype(np.int64)
        points[points == 32] = ord(BLANK)
        owner = np.repeat(np.arange(len(ends)), np.diff(np.r_[0, ends]))
        at = np.minimum(np.searchsorted(self.chars, points), len(self.chars) - 1)
        known = self.chars[at] == points
        size = np.where(known, 1, 1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF))
        total = np.bincount(owner[~known], weights=size[~known], minlength=len(ends)).astype(np.int64)
        symbols = np.where(known, self.char_ids[at], -1)
        key = points[:-1] << 32 | points[1:]
        joined = self.beside[np.minimum(np.searchsorted(self.beside, key), len(self.beside) - 1)] == key
        sequence = np.cumsum(np.r_[0, ~(joined & (owner[1:] == owner[:-1]))])
        symbols, sequence, owner = symbols[known], sequence[known], owner[known]
        blanks = np.zeros(len(ends), dtype=np.int64)
        while len(symbols):
            key = symbols[:-1] << 32 | symbols[1:]
            at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
            rank = np.full(len(symbols), NONE, dtype=np.int64)
            found = (self.pairs[at] == key) & (sequence[1:] == sequence[:-1])
            rank[:-1][found] = self.ranks[at[found]]
            firsts = np.flatnonzero(np.r_[True, sequence[1:] != sequence[:-1]])
            sizes = np.diff(np.r_[firsts, len(symbols)])
            lowest = np.repeat(np.minimum.reduceat(rank, firsts), sizes)
            done = lowest == NONE
            is_blank = done & (symbols == self.blank)
            blanks += np.bincount(owner[is_blank], minlength=len(ends))
            total += np.bincount(owner[done & ~is_blank], minlength=len(ends))
            hit = (rank == lowest) & ~done
            # Of overlapping places, as in "aaa", the first, third, ... are merged.
            index = np.arange(len(hit))
            before = np.maximum.accumulate(np.where(hit, -1, index)) if len(hit) else index
            hit &= (index - before) % 2 == 1
            merged = np.flatnonzero(hit)
            symbols[merged] = self.merged[at[merged]]
            left = ~done
            left[merged + 1] = False
            symbols, sequence, owner = symbols[left], sequence[left], owner[left]
        longest = len(self.blanks) - 1
        return total + blanks // longest + self.blanks[blanks % longest]


def read_merges(model: str) -> Merges:
    """Read the pieces and scores of a sentencepiece model file."""
    import sentencepiece

    vocabulary = sentencepiece.SentencePieceProcessor(model_file=model)
    plain = [i for i in range(len(vocabulary)) if not (
        vocabulary.is_control(i) or vocabulary.is_unknown(i) or vocabulary.is_byte(i) or vocabulary.is_unused(i))]
    return Merges([vocabulary.id_to_piece(i) for i in plain], [vocabulary.get_score(i) for i in plain])


def _stretches(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where each word with the blanks before it begins."""
    blank = data == 32
    begins = blank.copy()
    begins[1:] &= ~blank[:-1]
    begins[offsets[:-1][offsets[:-1] < len(data)]] = True
    return np.flatnonzero(begins)


def count_batches(batches: Iterator[pa.RecordBatch], merges: Merges) -> Iterator[pa.RecordBatch]:
    known, counts = np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    for batch in batches:
        texts = batch["text"].fill_null("")
        sizes = pc.binary_length(texts)
        # A text that isn't empty gets a blank in front, as the vocabulary's encoder adds one.
        texts = pc.if_else(pc.equal(sizes, 0), texts, pc.binary_join_element_wise("", pc.replace_substring(texts, BLANK, " "), " "))
        data, offsets = flat_text(texts)
        n_tokens = np.zeros(len(batch), dtype=np.int64)
        for a, b in slices(offsets, 2 << 20):
            part, own = data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]
            starts = _stretches(part, own)
            if not len(starts):
                continue
            ends = np.r_[starts[1:], len(part)]
            distinct, first, which = np.unique(byte_range_hashes(part, starts, ends), return_index=True, return_inverse=True)
            at = np.minimum(np.searchsorted(known, distinct), max(len(known) - 1, 0))
            old = known[at] == distinct if len(known) else np.zeros(len(distinct), dtype=bool)
            new = first[~old]
            tokens = np.empty(len(distinct), dtype=np.int64)
            tokens[old] = counts[at[old]]
            if len(new):
                length = ends[new] - starts[new]
                raw = part[ragged_ranges(starts[new], length)]
                ends_at = np.cumsum((raw & 0xC0) != 0x80)[np.cumsum(length) - 1]
                tokens[~old] = merges.count(raw.tobytes().decode("utf-8"), ends_at)
                if len(known) > REMEMBERED:
                    known, counts = known[:0], counts[:0]
                known, counts = np.r_[known, distinct[~old]], np.r_[counts, tokens[~old]]
                order = np.argsort(known, kind="stable")
                known, counts = known[order], counts[order]
            doc = np.searchsorted(own, starts, side="right") - 1
            n_tokens[a:b] = np.bincount(doc, weights=tokens[which], minlength=b - a).astype(np.int64)
        yield pa.RecordBatch.from_arrays([batch["doc_id"], sizes.cast(pa.int64()), pa.array(n_tokens)], ["doc_id", "n_bytes", "n_tokens"])


def count_tokens(docs: DataFrame, model: str | None = None) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of each row's ``text``; other columns are ignored.

    ``model`` is the file of a sentencepiece model of merged pieces with byte fallback, by default ``piece_bpe_32k.model`` in the folder
    that the environment variable TOKENIZER_DIR names. The file is read once, here. Counts leave out begin and end tokens. NULL and empty texts have
    0 tokens; an empty table returns no rows.
    """
    merges = read_merges(model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(lambda batches: count_batches(batches, merges), OUT_SCHEMA)
