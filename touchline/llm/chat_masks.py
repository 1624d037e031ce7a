"""Render chats for training, and mark which tokens the loss counts.

A conversation is rendered once as text, with a marker before and after each turn, and encoded once with the
position of every token. The loss counts what assistants say: their turns' stretches of text are sorted, as are the tokens, so a
binary search for each stretch gives the tokens that overlap it. No token crosses the end of a turn's header, as none does when a model goes on from there.

Markers inside what people said are escaped by a backslash, so that the text can be told apart from the template and read back.

Turns are sorted by Spark and streamed, so that a conversation of any length passes through a task a piece at a time. Pieces end at turn
borders, where the markers part tokens anyway. A long conversation returns several rows, numbered by ``piece``.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
#: Characters after which a piece ends with its turn.
PIECE_CHARS = 200_000

OUT_SCHEMA = "conv_id long, piece int, formatted string, tokens array<int>, loss_tokens array<boolean>, token_starts array<int>, token_ends array<int>, loss_spans array<struct<start: long, end: long>>"


def escape(text: str) -> str:
    """Put a backslash into each ``<|``, and one more into each that has some already."""
    if "<" not in text:
        return text
    parts = text.split("<")
    return parts[0] + "".join("<" + ("\\" + p if p.lstrip("\\").startswith("|") else p) for p in parts[1:])


def unescape(text: str) -> str:
    if "<\\" not in text:
        return text
    parts = text.split("<")
    return parts[0] + "".join("<" + (p[1:] if p.startswith("\\") and p.lstrip("\\").startswith("|") else p) for p in parts[1:])


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]], list[int]]:
    """The formatted text, the stretches in it that assistants said, and where each turn's header ends."""
    parts, spans, heads, at = [], [], [], 0
    for role, text in turns:
        head, body = f"{START}{escape(role)}\n", escape(text)
        if role == "assistant":
            spans.append((at + len(head), at + len(head) + len(body)))
        heads.append(at + len(head))
        parts += [head, body, END, "\n"]
        at += len(head) + len(body) + len(END) + 1
    return "".join(parts), spans, heads


def read_back(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts of a rendered conversation; roles hold no line feed."""
    turns = []
    for part in formatted.split(START)[1:]:
        role, _, text = part.partition("\n")
        turns.append((unescape(role), unescape(text[:-len(END) - 1])))
    return turns


def encode(encoder, formatted: str, heads: list[int]) -> tuple[list[int], np.ndarray]:
    """Tokens of the formatted text and their first and last characters' offsets; none crosses one of ``heads``."""
    cuts = [0, *heads, len(formatted)]
    encoded = encoder.encode([formatted[a:b] for a, b in zip(cuts, cuts[1:])], is_pretokenized=True, add_special_tokens=False)
    parts = np.array(encoded.word_ids, dtype=np.int64)
    return encoded.ids, np.array(encoded.offsets, dtype=np.int64).reshape(-1, 2) + np.array(cuts)[parts, None]


def loss_texts(formatted: str, loss: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> list[str]:
    """The stretches of text under the tokens that the loss counts."""
    starts, ends = starts[loss], ends[loss]
    if not len(starts):
        return []
    new = np.flatnonzero(starts[1:] > ends[:-1]) + 1
    return [formatted[a:b] for a, b in zip(starts[np.r_[0, new]], ends[np.r_[new - 1, len(ends) - 1]])]


def loss_mask(offsets: np.ndarray | list[tuple[int, int]], spans: list[tuple[int, int]]) -> np.ndarray:
    """Which tokens overlap one of the sorted spans."""
    mask = np.zeros(len(offsets), dtype=bool)
    if len(offsets):
        starts, ends = np.array(offsets).T
        for a, b in spans:
            if a < b:
                mask[np.searchsorted(ends, a, side="right"):np.searchsorted(starts, b, side="left")] = True
    return mask


def _encoder(vocabulary: str):
    from tokenizers import AddedToken, Tokenizer

    encoder = Tokenizer.from_str(vocabulary)
    encoder.add_special_tokens([AddedToken(x, special=True, normalized=False) for x in (START, END)])
    return encoder


def format_batches(batches: Iterator[pa.RecordBatch], vocabulary: str) -> Iterator[pa.RecordBatch]:
    encoder = _encoder(vocabulary)

    def finished(conv_id: int | None, piece: int, turns: list[tuple[str, str]]) -> dict:
        formatted, spans, heads = render(turns)
        tokens, offsets = encode(encoder, formatted, heads)
        return {"conv_id": conv_id, "piece": piece, "formatted": formatted, "tokens": tokens, "loss_tokens": loss_mask(offsets, spans).tolist(),
                "token_starts": offsets[:, 0].astype(np.int32), "token_ends": offsets[:, 1].astype(np.int32), "loss_spans": [{"start": a, "end": b} for a, b in spans]}

    schema = pa.schema([("conv_id", pa.int64()), ("piece", pa.int32()), ("formatted", pa.string()), ("tokens", pa.list_(pa.int32())),
                        ("loss_tokens", pa.list_(pa.bool_())), ("token_starts", pa.list_(pa.int32())), ("token_ends", pa.list_(pa.int32())),
                        ("loss_spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))])
    current, piece, turns, held, started = None, 0, [], 0, False
    for batch in batches:
        done = []
        for conv_id, role, text in zip(*(batch[x].to_pylist() for x in ("conv_id", "role", "text"))):
            if started and conv_id != current:
                if turns:
                    done.append(finished(current, piece, turns))
                piece, turns, held = 0, [], 0
            current, started = conv_id, True
            turns.append((role or "", text or ""))
            held += len(text or "")
            if held > PIECE_CHARS:
                done.append(finished(current, piece, turns))
                piece, turns, held = piece + 1, [], 0
        if done:
            yield pa.RecordBatch.from_pylist(done, schema=schema)
    if turns:
        yield pa.RecordBatch.from_pylist([finished(current, piece, turns)], schema=schema)


def format_chats(turns: DataFrame, vocabulary_file: str | None = None) -> DataFrame:
    """Format the conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``; other columns are ignored).

    Returns for each conversation, and each piece of a long one, the ``formatted`` text, its ``tokens``, ``loss_tokens`` (whether the loss counts each token), ``token_starts`` and ``token_ends`` (each token's place in ``formatted``, in characters) and ``loss_spans``
    (the assistants' stretches of ``formatted``, in characters). ``vocabulary_file`` is a tokenizers file, by default ``byte_bpe_50k.json`` in the
    folder that TOKENIZER_DIR names. NULL roles and texts count as empty. Turns with the same number are ordered by role, then text; a NULL number
    comes first. Rows with a NULL ``conv_id`` form one conversation. An empty table returns no rows.
    """
    with open(vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        vocabulary = file.read()
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").select("conv_id", "role", "text")
    return ordered.mapInArrow(lambda batches: format_batches(batches, vocabulary), OUT_SCHEMA)


def digest(formatted: DataFrame) -> DataFrame:
    """Check sums of what can be read back from formatted conversations.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (role, line feed, text and line feed of each turn), ``loss_chars`` and ``loss_sha256`` (the text under the
    loss mask, unescaped, nothing between) and ``formatted_chars``. Pieces are read in order, so the sums of a long conversation are built as it passes.
    """
    import hashlib

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        state: list | None = None

        def rows(done: list[list]) -> pa.RecordBatch:
            columns = [[s[0], s[1], s[2].hexdigest(), s[3], s[4].hexdigest(), s[5]] for s in done]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*columns), types)], names)

        for batch in batches:
            done = []
            masks = zip(*([row.values.to_numpy(zero_copy_only=False) for row in batch[x]] for x in ("loss_tokens", "token_starts", "token_ends")))
            for conv_id, piece, text, mask in zip(*(batch[x].to_pylist() for x in ("conv_id", "piece", "formatted")), masks):
                if piece == 0:
                    if state:
                        done.append(state)
                    state = [conv_id, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, said in read_back(text):
                    state[1] += 1
                    state[2].update(f"{role}\n{said}\n".encode())
                for said in map(unescape, loss_texts(text, *mask)):
                    state[3] += len(said)
                    state[4].update(said.encode())
                state[5] += len(text)
            if done:
                yield rows(done)
        if state:
            yield rows([state])

    return formatted.select("conv_id", "piece", "formatted", "loss_tokens", "token_starts", "token_ends").mapInArrow(
        run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
