"""Tell fluent text from junk by how well a language model of trusted text predicts it.

The model is an interpolated Kneser-Ney model with modified discounts over the bytes of the text. It needs no word list, so it
scores any language and spelling. Its n-gram counts are summed in Spark over all trusted documents, and joined there: counts with
the totals of their contexts, and with the probabilities of the next shorter n-grams. The finished model is dealt into shards by the two
bytes before the predicted one, each of a bounded size. Every shard is sent out once and scores the places in all documents that are its own; the sums
over shards give each document's perplexity. A document is rejected if its perplexity is above a quantile of
trusted documents in its language, with a margin; these are a fifth of all trusted ones, which the model hasn't seen.

Abuse hardly shows in a whole text's perplexity: it is a few words among many fluent ones. A second model of the same kind, of texts labelled
toxic, finds it. Places that surprise the trusted model far more than the toxic one add up to the document's abuse score, which has its own limit.
What clean text of the same length adds up to is taken off first, so that a text isn't abusive for being long.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.linked_groups import filed
from touchline.llm.ragged import flat_text, slices
from touchline.llm.row_lists import listed_rows, parted

ORDER = 5
#: N-grams and contexts that one shard holds (17 bytes each on its way, 24 to 48 in a task).
SHARD_ROWS = 4_000_000
#: N-grams that are looked up at a time, so that the arrays in between stay small.
LOOKED_UP = 1 << 17
#: Bytes of average text that are added to each document, so that a few odd words don't decide on a short one.
PRIOR_BYTES = 200
#: One in so many trusted documents is kept from the model and sets the limits.
HELD_OUT = 5
#: How many nats more than the toxic model the trusted one must need for a byte, for it to count as abuse.
SURPRISE = 2
SCORES_SCHEMA = "doc_id long, lang string, row long, nats double, abuse double, n_bytes long"


def _grams(data: np.ndarray, offsets: np.ndarray, order: int) -> np.ndarray:
    """The last ``order`` bytes up to each byte as one number; before a document's first byte stand zeros."""
    out = data.astype(np.int64)
    for back in range(1, min(order, len(data))):
        before = data[:-back].astype(np.int64)
        before <<= 8 * back
        out[back:] |= before
    for place in range(order - 1):  # what came from the document before goes again
        out[offsets[:-1][np.diff(offsets) > place] + place] &= (1 << 8 * (place + 1)) - 1
    return out


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    grams, counts = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    for batch in batches:
        data, offsets = flat_text(batch["text"])
        for a, b in slices(offsets, 2 << 20):
            new, n = np.unique(_grams(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], ORDER), return_counts=True)
            both, n = np.r_[grams, new], np.r_[counts, n]
            order = np.argsort(both, kind="stable")
            firsts = np.flatnonzero(np.r_[True, np.diff(both[order]) != 0]) if len(both) else np.zeros(0, dtype=np.int64)
            grams, counts = both[order][firsts], np.add.reduceat(n[order], firsts) if len(firsts) else counts
            if len(grams) > SHARD_ROWS:
                yield pa.RecordBatch.from_arrays([pa.array(grams), pa.array(counts)], ["gram", "n"])
                grams, counts = grams[:0], counts[:0]
    yield pa.RecordBatch.from_arrays([pa.array(grams), pa.array(counts)], ["gram", "n"])


def train(trusted: DataFrame, toxic: DataFrame) -> DataFrame:
    """The models of all ``trusted`` and of all ``toxic`` texts, told apart by the column ``toxic``.

    ``nats`` is the natural logarithm of the probability of an n-gram's last byte. One n-gram of each context also has the logarithm of the
    context's weight, ``weight``. Both models are made in the same steps, since each step costs the driver memory however few rows it has.
    """
    counted = [texts.select("text").mapInArrow(_count, "gram long, n long").withColumn("toxic", F.lit(kind)) for kind, texts in ((False, trusted), (True, toxic))]
    by_size = {ORDER: filed(counted[0].unionByName(counted[1]).groupBy("toxic", "gram").agg(F.sum("n").alias("n")))}
    for size in range(ORDER - 1, 0, -1):  # shorter n-grams count the different bytes seen before them
        by_size[size] = filed(by_size[size + 1].groupBy("toxic", F.col("gram").bitwiseAND((1 << 8 * size) - 1).alias("gram")).agg(F.count(F.lit(1)).alias("n")))
    few = reduce(DataFrame.unionByName, (own.where("n <= 4").select(F.lit(size).alias("size"), "toxic", "n") for size, own in by_size.items()))
    c = {(r["size"], r["toxic"], r["n"]): r["c"] for r in few.groupBy("size", "toxic", "n").agg(F.count(F.lit(1)).alias("c")).collect()}

    def discount(size: int, kind: bool) -> Column:
        one, two = c.get((size, kind, 1), 0), c.get((size, kind, 2), 0)
        y = one / max(1, one + 2 * two)
        less = [min(max(k - (k + 1) * y * c.get((size, kind, k + 1), 0) / max(1, c.get((size, kind, k), 0)), 0.1), k - 0.1) for k in (1, 2, 3)]
        return F.when(F.col("n") == 1, less[0]).when(F.col("n") == 2, less[1]).otherwise(less[2])

    parts, shorter = [], None
    for size in range(1, ORDER + 1):
        # A context has 256 n-grams at most.
        context = Window.partitionBy("toxic", F.shiftright("gram", 8))
        own = by_size[size].withColumn("less", F.when(F.col("toxic"), discount(size, True)).otherwise(discount(size, False))) \
            .select("toxic", "gram", "n", "less", F.sum("n").over(context).alias("total"), F.sum("less").over(context).alias("left"), F.min("gram").over(context).alias("least")) \
            .withColumn("weight", F.col("left") / F.col("total"))
        if shorter is None:
            own = own.withColumn("lower", F.lit(1 / 256))
        else:
            own = own.withColumn("ending", F.col("gram").bitwiseAND((1 << 8 * (size - 1)) - 1)).join(shorter, ["toxic", "ending"])
        found = filed(own.select("toxic", "gram", ((F.col("n") - F.col("less")) / F.col("total") + F.col("weight") * F.col("lower")).alias("p"),
                                 F.when(F.col("gram") == F.col("least"), F.col("weight")).alias("weight")))
        shorter = found.select("toxic", F.col("gram").alias("ending"), F.col("p").alias("lower"))
        parts.append(found.select(F.lit(size).cast("byte").alias("size"), "toxic", "gram", F.log("p").cast("float").alias("nats"), F.log("weight").cast("float").alias("weight")))
    return reduce(DataFrame.unionByName, parts)


def _shard_of(before: np.ndarray | Column, shards: int):
    """Shard of the two bytes before the predicted one."""
    return before * 40503 % 65521 % shards


class Table:
    """Numbers looked up by key: a flat table in which a taken slot sends a key on to the next."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.bits = max(4, int(2 * len(keys)).bit_length())
        self.keys = np.full(1 << self.bits, -1, dtype=np.int64)
        self.values = np.zeros(1 << self.bits, dtype=np.float32)
        slot = self._slot(keys)
        while len(keys):
            free = self.keys[slot] == -1
            at = np.flatnonzero(free)[np.unique(slot[free], return_index=True)[1]]
            self.keys[slot[at]], self.values[slot[at]] = keys[at], values[at]
            left = np.ones(len(keys), dtype=bool)
            left[at] = False
            keys, values, slot = keys[left], values[left], (slot[left] + 1) & ((1 << self.bits) - 1)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Value of each key, and whether it is there."""
        slot = self._slot(keys)
        seen = self.keys[slot]
        found, out = seen == keys, self.values[slot]
        at = np.flatnonzero(~found & (seen != -1))
        slot = slot[at]
        while len(at):
            slot = (slot + 1) & ((1 << self.bits) - 1)
            seen = self.keys[slot]
            hit = seen == keys[at]
            found[at[hit]], out[at[hit]] = True, self.values[slot[hit]]
            more = ~hit & (seen != -1)
            at, slot = at[more], slot[more]
        return out, found


class Shard:
    """The part of a model that predicts what follows some pairs of bytes."""

    def __init__(self, rows: pa.Table, number: int, shards: int):
        self.number, self.shards = number, shards
        self.rows = tuple(rows[x].to_numpy() for x in ("size", "gram", "nats", "weight"))
        self.grams: dict[int, Table] = {}
        self.contexts: dict[int, Table] = {}

    def _fill(self) -> None:
        """Make the tables. They take several times the memory of their rows, so this happens in the tasks and not before."""
        size, gram, nats, weight = self.rows
        for k in range(1, ORDER + 1):
            own, context = size == k, (size == k) & ~np.isnan(weight)
            self.grams[k], self.contexts[k] = Table(gram[own], nats[own]), Table(gram[context] >> 8, weight[context])
        self.rows = ()

    def nats(self, grams: np.ndarray) -> np.ndarray:
        """Minus log probability of each n-gram's last byte; 0 where another shard has it."""
        if self.rows:
            self._fill()
        out = np.zeros(len(grams))
        at = np.arange(len(grams))
        if self.shards > 1:
            at = np.flatnonzero(_shard_of((grams >> 8) & 0xFFFF, self.shards) == self.number)
        for size in range(ORDER, 0, -1):
            gram = grams[at] & ((1 << 8 * size) - 1)
            value, found = self.grams[size].find(gram)
            out[at[found]] -= value[found]
            at, gram = at[~found], gram[~found]
            value, found = self.contexts[size].find(gram >> 8)
            out[at[found]] -= value[found]
        out[at] += math.log(256)
        return out


class Pair:
    """The parts of the trusted and the toxic model that predict what follows the same pairs of bytes."""

    def __init__(self, trusted: Shard, toxic: Shard | None):
        self.trusted, self.toxic = trusted, toxic

    def score(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Minus log probability of each n-gram's last byte in trusted text, and how far it speaks for abuse."""
        nats, abuse = np.zeros(len(grams)), np.zeros(len(grams))
        for first in range(0, len(grams), LOOKED_UP):
            own = slice(first, first + LOOKED_UP)
            nats[own] = self.trusted.nats(grams[own])
            if self.toxic:
                at = first + np.flatnonzero(nats[own] > SURPRISE)
                abuse[at] = np.maximum(0, nats[at] - self.toxic.nats(grams[at]) - SURPRISE)
        return nats, abuse


def shards_of(model: DataFrame) -> Iterator[Pair]:
    """Both models, cut into as many shards as their size asks for; n-grams of up to two bytes are in each."""
    rows = {r["toxic"]: r["n"] for r in model.groupBy("toxic").agg((F.count(F.lit(1)) + F.count("weight")).alias("n")).collect()}
    shards = max(1, math.ceil(sum(rows.values()) / SHARD_ROWS))
    for number in range(shards):
        own = (F.col("size") <= 2) | (_shard_of(F.shiftright("gram", 8).bitwiseAND(0xFFFF), shards) == number)
        part = (model.where(own) if shards > 1 else model).toArrow()
        trusted, toxic = (Shard(part.filter(pc.equal(part["toxic"], kind)), number, shards) for kind in (False, True))
        yield Pair(trusted, toxic if rows.get(True) else None)


def perplexities(docs: DataFrame, model: DataFrame) -> DataFrame:
    """Scores of each distinct row by both models of ``train``.

    Returns ``doc_id``, ``lang``, ``row`` (a hash of id and text), ``n_bytes``, ``nats`` and ``abuse`` (over the whole text) and ``copies``.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("lang").cast("string").alias("lang"),
                       F.xxhash64("doc_id", "text").alias("row"), F.col("text").cast("string").alias("text"))

    def scan(sent):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                data, offsets = flat_text(batch["text"])
                totals = np.zeros((2, len(batch)))
                for a, b in slices(offsets, 1 << 20):
                    own = offsets[a:b + 1] - offsets[a]
                    for total, score in zip(totals, sent.value.score(_grams(data[offsets[a]:offsets[b]], own, ORDER))):
                        total[a:b] = np.diff(np.r_[0, np.cumsum(score)][own])
                yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["lang"], batch["row"], *map(pa.array, totals), pa.array(np.diff(offsets))],
                                                 ["doc_id", "lang", "row", "nats", "abuse", "n_bytes"])
        return run

    parts, shards = None, 0
    for pair in shards_of(model):
        shards = pair.trusted.shards
        part = rows.mapInArrow(scan(spark.sparkContext.broadcast(pair)), SCORES_SCHEMA)
        parts = part if parts is None else parts.unionByName(part)
    # Rows that repeat as a whole meet here, each once per shard.
    copies = (F.count(F.lit(1)) / shards).cast("int")
    return parts.groupBy("doc_id", "lang", "row", "n_bytes").agg(
        (F.sum("nats") / copies).alias("nats"), (F.sum("abuse") / copies).alias("abuse"), copies.alias("copies"))


def labelled(labels: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Ids of trusted documents, whose every label says good quality and not toxic, and of those with a label that says toxic."""
    by_id = labels.where("doc_id is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id")) \
        .agg(F.min("quality").alias("quality"), F.max(F.coalesce("toxic", F.lit(0))).alias("toxic"))
    return by_id.where("quality = 1 and toxic = 0").select("doc_id"), by_id.where("toxic = 1").select("doc_id")


def learned_from(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """The texts of all ``ids``. Hardly any text leaves its task to find its label."""
    key = F.xxhash64("doc_id")  # different for each long
    return listed_rows(texts.where("doc_id is not null").withColumn("key", key), "key", ids.select(key.alias("key"))).select("doc_id", "text")


def judge(docs: DataFrame, labels: DataFrame, quantile: float = 0.99, margin: float = 1.05, abuse_margin: float = 1.25) -> DataFrame:
    """Perplexity, abuse score and verdict of each document.

    ``docs`` has ``doc_id``, ``lang`` and ``text``; ``labels`` has ``doc_id``, ``quality`` and ``toxic`` (0 or 1) for some of them. Returns, per row of ``docs``: ``doc_id``,
    ``lang``, ``row`` (a hash of id and text), ``perplexity`` (per byte), ``highest``, ``abuse``, ``highest_abuse`` and ``fluent``: whether neither is above its
    limit. ``highest`` is ``margin`` times the ``quantile`` of the held-out trusted documents in the same language, or in all languages where that has none;
    ``highest_abuse`` is ``abuse_margin`` times the larger of the two quantiles. ``abuse`` is below 0 where a text has less of it than clean ones. NULL and empty texts take the average perplexity and no abuse. Without any
    trusted document every document is fluent; without toxic ones no text is abusive. An empty table returns no rows. The models learn from
    all toxic documents and all trusted ones that aren't held out.
    """
    trusted, toxic = (filed(ids) for ids in labelled(labels))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).where("text is not null")
    held_out = F.pmod(F.xxhash64("doc_id", F.lit(HELD_OUT)), F.lit(HELD_OUT)) == 0
    scores = filed(perplexities(docs, train(learned_from(texts, trusted.where(~held_out)), learned_from(texts, toxic))))
    good = scores.join(trusted.where(held_out), "doc_id", "left_semi")
    average = good.agg(F.coalesce(F.sum("nats") / F.sum("n_bytes"), F.lit(math.log(256)))).first()[0]
    perplexity = F.exp((F.col("nats") + PRIOR_BYTES * average) / (F.col("n_bytes") + PRIOR_BYTES))
    # Clean text has some surprises too. Their sum grows with the length, so what clean text of that length has on average doesn't count. Chance
    # adds to it by the root of the length, and once more for the average, which is known from so many bytes only.
    usual = (F.sum("abuse") / F.greatest(F.sum("n_bytes"), F.lit(1))).alias("rate"), F.greatest(F.sum("n_bytes"), F.lit(1)).alias("seen")
    rates = good.groupBy(F.col("lang").alias("_lang")).agg(*usual)
    rate, seen = [F.lit(x).cast("double") for x in good.agg(*usual).first()]
    rate, seen = F.coalesce("rate", rate, F.lit(0.0)), F.coalesce("seen", seen, F.lit(1.0))
    abuse = (F.col("abuse") - rate * F.col("n_bytes")) / F.sqrt(F.col("n_bytes") * (1 + F.col("n_bytes") / seen) + PRIOR_BYTES)
    scores, good = (x.join(F.broadcast(rates), F.col("lang").eqNullSafe(F.col("_lang")), "left").drop("_lang") for x in (scores, good))
    limits = (F.percentile_approx(perplexity, quantile, 10_000) * margin, F.greatest(F.percentile_approx(abuse, quantile, 10_000), F.lit(0.0)) * abuse_margin)
    by_language = good.groupBy(F.col("lang").alias("_lang")).agg(limits[0].alias("own"), limits[1].alias("own_abuse"))
    overall = [F.lit(x).cast("double") for x in good.agg(*limits).first()]
    return scores.join(by_language, F.col("lang").eqNullSafe(F.col("_lang")), "left") \
        .withColumn("again", F.explode(F.sequence(F.lit(1), F.col("copies")))) \
        .select("doc_id", "lang", "row", perplexity.alias("perplexity"), F.coalesce("own", overall[0], F.lit(math.inf)).alias("highest"),
                abuse.alias("abuse"), F.coalesce(F.greatest("own_abuse", overall[1]), F.lit(math.inf)).alias("highest_abuse")) \
        .withColumn("fluent", (F.col("perplexity") <= F.col("highest")) & (F.col("abuse") <= F.col("highest_abuse")))


def drop_junk(docs: DataFrame, labels: DataFrame, quantile: float = 0.99, margin: float = 1.05, abuse_margin: float = 1.25) -> DataFrame:
    """``docs`` with all their columns, without the rows that ``judge`` doesn't find fluent."""
    junk = filed(judge(docs, labels, quantile, margin, abuse_margin).where("not fluent").select(F.col("row").alias("key")))
    return parted(docs, F.xxhash64(docs["doc_id"].cast("long"), docs["text"]), junk)[0]
