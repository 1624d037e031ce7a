"""Link documents whose sets of word n-grams are nearly the same.

A similarity join by vertical partitioning. All n-grams stand in one global order, rare
ones first, and the order is cut into fragments. Two sets are compared fragment by
fragment, each in its own row, and the partial overlaps of a pair are summed.

Which pairs are compared follows from the order: sets as similar as asked for share an n-gram
among the first few of both, their prefixes. Groups of near copies can be huge, so pairs
are not formed within them at once. Every set is first compared with one other
set that it shares most prefix n-grams with, in rounds, until a round links little
more. The first round takes the sets with the most common n-grams as partners, which are likely originals; most near copies are in one group by then. Pairs of different groups that still share a
prefix n-gram are left, and all of those are compared.

Most documents have no partner. A set with more n-grams of its own than a similar set may differ by is dropped first; half of all n-grams, by their
hash, are counted to find these. The n-grams of the sets that remain are then counted once more, all of them, for the order.

Documents with equal sets are one node throughout. A node is known by a 64-bit hash of its set.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm import sightings
from touchline.llm.linked_groups import kept, linked_groups
from touchline.llm.ragged import flat_text, mix, range_hashes

#: Levels of n-grams (4 per doubling of their count) at which the next fragment of the global order begins.
RARITY_STEPS = (4, 8, 16)
FRAGMENTS = len(RARITY_STEPS) + 1
#: ``part`` of a set's prefix; its fragments are 0, 1, ...
PREFIX = -1

SETS_SCHEMA = "doc_id long, node long, size int, grams array<long>"
PARTS_SCHEMA = "node long, size int, common int, alone int, part int, grams array<long>"


def _sets_of(words: np.ndarray, first: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct n-grams of some documents one after the other, how many each has, and a hash of each set."""
    counts = np.diff(first)
    starts = np.arange(len(words))
    doc = np.repeat(np.arange(len(counts)), counts)
    ends = np.minimum(starts + n, first[1:][doc]) if len(starts) else starts
    own = (ends - starts == n) | (starts == first[:-1][doc] if len(starts) else False)
    hashes, doc = range_hashes(words, starts[own], ends[own]), doc[own]
    order = np.lexsort((hashes, doc))
    hashes, doc = hashes[order], doc[order]
    new = np.r_[True, (hashes[1:] != hashes[:-1]) | (doc[1:] != doc[:-1])] if len(doc) else np.zeros(0, dtype=bool)
    grams, sizes = hashes[new], np.bincount(doc[new], minlength=len(counts))
    sums, ends = np.r_[np.uint64(0), np.cumsum(mix(grams), dtype=np.uint64)], np.cumsum(sizes)
    return grams, sizes, mix(sums[ends] - sums[ends - sizes] + sizes.astype(np.uint64)).view(np.int64)


class GramSets:
    """The distinct n-grams of each of a chunk's documents, and which documents are the first with their set."""

    def __init__(self, docs: pa.Table, n: int):
        docs, _ = sightings.ordered(docs)
        self.doc_ids = docs["doc_id"]
        # Words are gone once their slice has its n-grams, and the sorted texts before these are put together.
        parts = [_sets_of(hashes, first, n) for _, _, _, first, hashes in sightings.word_slices(*flat_text(docs["text"]), lower=True)]
        del docs
        self.grams, self.sizes, self.nodes = (np.concatenate(x) for x in zip(*parts))
        self.doc = np.repeat(np.arange(len(self.sizes), dtype=np.int32), self.sizes)
        self.counted = self.grams < np.uint64(1 << 63)
        self.first = np.zeros(len(self.sizes), dtype=bool)
        self.first[np.unique(self.nodes, return_index=True)[1]] = True


def _counted(docs: pa.Table, n: int, buckets: int) -> pa.Table:
    chunk, sets = docs["chunk"][0].as_py(), GramSets(docs, n)
    keys = sightings.short_keys(sets.grams[sets.first[sets.doc] & sets.counted], buckets)
    return sightings.parcels(chunk, *np.unique(keys, return_counts=True), buckets)


def _sets(docs: pa.Table, answers: pa.Table, n: int, percent: int, buckets: int) -> pa.Table:
    """A row per document, with its n-grams if it is the first with a set that could have a partner."""
    sets = GramSets(docs, n)
    keys = sightings.short_keys(sets.grams[sets.counted], buckets)
    own = sets.doc[sets.counted]
    if len(keys):
        own = own[sightings.level_of(keys, np.unique(keys), answers) == 0]
    able = sets.first & (sets.sizes > 0) & (100 * np.bincount(own, minlength=len(sets.sizes)) <= (100 - percent) * sets.sizes)
    chosen = sets.grams[able[sets.doc]].view(np.int64)
    offsets = pa.array(np.r_[0, np.cumsum(np.where(able, sets.sizes, 0))], pa.int32(), mask=np.r_[~able, False])
    return pa.table({"doc_id": sets.doc_ids, "node": pa.array(sets.nodes), "size": pa.array(sets.sizes, pa.int32()),
                     "grams": pa.ListArray.from_arrays(offsets, pa.array(chosen))})


def _flat_sets(sets: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray, np.ndarray]:
    sets = sets.sort_by("node")
    grams = sets["grams"].combine_chunks()
    sizes = pc.list_value_length(grams).to_numpy()
    return sets, grams.flatten().to_numpy().view(np.uint64), np.repeat(np.arange(len(sizes)), sizes), np.r_[0, np.cumsum(sizes)]


def _recounted(sets: pa.Table, buckets: int) -> pa.Table:
    keys = sightings.short_keys(_flat_sets(sets)[1], buckets)
    return sightings.parcels(sets["chunk"][0].as_py(), *np.unique(keys, return_counts=True), buckets)


def _parts(sets: pa.Table, answers: pa.Table, percent: int, buckets: int) -> pa.Table:
    """The prefix and the fragments of each set, in the global order."""
    sets, grams, owner, offsets = _flat_sets(sets)
    keys = sightings.short_keys(grams, buckets)
    level = sightings.level_of(keys, np.unique(keys), answers).astype(np.int64)
    step = np.searchsorted(RARITY_STEPS, level)
    order = np.lexsort((grams, step, level > 0, owner))
    grams, step = grams[order].view(np.int64), step[order]
    alone = np.bincount(owner[level == 0], minlength=len(sets))
    common = np.bincount(owner, weights=level, minlength=len(sets))
    columns: dict[str, list] = {x.split()[0]: [] for x in PARTS_SCHEMA.split(", ")}
    for i, node in enumerate(sets["node"].to_pylist()):
        size = int(offsets[i + 1] - offsets[i])
        # N-grams of its own come first in the order, and match nothing.
        a, b, prefix = offsets[i] + alone[i], offsets[i + 1], size - -(-percent * size // 100) + 1 - alone[i]
        if prefix <= 0:
            continue
        firsts, lasts = sightings.bounds(step[a:b])
        for part, x, y in [(PREFIX, 0, prefix)] + [(int(step[a + x]), x, y) for x, y in zip(firsts, lasts)]:
            for name, value in zip(columns, (node, size, int(100 * common[i] / size), alone[i], part, grams[a + x:min(a + y, b)])):
                columns[name].append(value)
    kinds = {"grams": pa.list_(pa.int64()), "node": pa.int64()}
    return pa.table({k: pa.array(v, kinds.get(k, pa.int32())) for k, v in columns.items()})


def _links(pairs: DataFrame, fragments: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, size_a, b, size_b) that are similar enough, by summed partial overlaps."""
    by_part = pairs.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(FRAGMENTS - 1)))) \
        .withColumn("at_a", F.xxhash64("a", "part")).withColumn("at_b", F.xxhash64("b", "part"))
    left = fragments.select(F.col("at").alias("at_a"), F.col("grams").alias("grams_a"))
    right = fragments.select(F.col("at").alias("at_b"), F.col("grams").alias("grams_b"))
    partial = by_part.join(left, "at_a").join(right, "at_b") \
        .withColumn("overlap", F.size(F.array_intersect("grams_a", "grams_b")))
    total = partial.groupBy("a", "b").agg(F.sum("overlap").alias("overlap"), F.first(F.col("size_a") + F.col("size_b")).alias("sizes"))
    return total.where(100 * F.col("overlap") >= percent * (F.col("sizes") - F.col("overlap"))).select("a", "b")


def _similar_links(prefixes: DataFrame, fragments: DataFrame, percent: int) -> DataFrame:
    """Links that connect all sets which any similar pairs connect."""
    def near_size(a: str, b: str):
        return 100 * F.least(a, b) >= percent * F.greatest(a, b)

    open_grams, found, n_found, turn = prefixes.withColumn("root", F.col("node")), None, 0, 0
    while True:
        # Grams whose sets are not one group yet, each with one of its sets, another one each turn.
        chosen = open_grams.groupBy("gram").agg(
            F.min("root").alias("low"), F.max("root").alias("high"),
            F.max(F.struct((F.xxhash64("node", F.lit(turn)) if turn else F.col("common")).alias("draw"), "node", "size", "root")).alias("pivot")) \
            .where("low <> high").select("gram", "pivot")
        open_grams = kept(open_grams.drop("pivot").join(chosen, "gram"))
        tries = open_grams.where(F.col("root") != F.col("pivot.root")).where(near_size("size", "pivot.size")) \
            .groupBy(F.col("node").alias("a"), F.col("size").alias("size_a"), F.col("pivot.node").alias("b"), F.col("pivot.size").alias("size_b")) \
            .agg(F.count(F.lit(1)).alias("shared")) \
            .groupBy("a", "size_a").agg(F.max(F.struct("shared", "b", "size_b")).alias("best")) \
            .select("a", "size_a", "best.b", "best.size_b")
        new = kept(_links(tries, fragments, percent))
        n_new = new.count()
        found = new if found is None else found.unionByName(new)
        n_found += n_new
        roots = linked_groups(found)
        open_grams = open_grams.drop("root").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
        turn += 1
        if 10 * n_new <= n_found:
            break
    # What is left: pairs of different groups. The largest group of a gram is never paired with itself.
    largest = open_grams.groupBy("gram", "root").agg(F.count(F.lit(1)).alias("n")) \
        .groupBy("gram").agg(F.max(F.struct("n", "root")).alias("main")).select("gram", F.col("main.root").alias("main"))
    sides = open_grams.select("gram", "node", "size", "place", "root").join(largest, "gram")
    outer = sides.where("root <> main").select("gram", *(F.col(x).alias(f"{x}_a") for x in ("node", "size", "place", "root")))
    inner = sides.select("gram", "main", *(F.col(x).alias(f"{x}_b") for x in ("node", "size", "place", "root")))
    # Nothing is common before a pair's first common n-gram, so the shorter rest from there on must be enough. Later common n-grams
    # that leave too little are not listed; those that are listed are the first ones, without gaps.
    rest = F.least(F.col("size_a") - F.col("place_a"), F.col("size_b") - F.col("place_b"))
    common = outer.join(inner, "gram").where("root_a <> root_b and (root_b = main or node_a < node_b)") \
        .where(100 * rest >= percent * (F.col("size_a") + F.col("size_b") - rest)) \
        .groupBy(F.least("node_a", "node_b").alias("a"), F.greatest("node_a", "node_b").alias("b")) \
        .agg(F.count(F.lit(1)).alias("common"),
             F.max(F.struct("place_a", (F.col("size_a") - F.col("place_a") - 1).alias("rest_a"), (F.col("size_b") - F.col("place_b") - 1).alias("rest_b"))).alias("last"),
             F.first(F.when(F.col("node_a") < F.col("node_b"), F.col("size_a")).otherwise(F.col("size_b"))).alias("size_a"),
             F.first(F.when(F.col("node_a") < F.col("node_b"), F.col("size_b")).otherwise(F.col("size_a"))).alias("size_b"))
    # Past the last listed n-gram, at most the shorter rest can still be common.
    most = F.col("common") + F.least("last.rest_a", "last.rest_b")
    pairs = common.where(100 * most >= percent * (F.col("size_a") + F.col("size_b") - most)).select("a", "size_a", "b", "size_b")
    return found.unionByName(_links(pairs, fragments, percent))


def link_similar_documents(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """The group of each document under links between n-gram sets with a Jaccard similarity of ``percent`` or more.

    Takes ``doc_id`` and ``text``; other columns are ignored. Words are compared with A-Z in lower case. A document with
    fewer than ``n`` words has its whole word sequence as its only n-gram; without words (NULL or empty text) it has none and is
    linked with nothing. Returns, per row of ``docs``: ``doc_id``, ``n_shingles`` (distinct n-grams), ``component_id`` (the smallest
    ``doc_id`` reachable by links, its own included; NULL ids count only where no other is reached) and ``n_same`` (rows with the same set).
    An empty table returns no rows.
    """
    chunks = sightings.chunk_count(docs)
    buckets = max(16, chunks // 2)
    dealt = sightings.in_chunks(docs, chunks)
    counted = dealt.groupBy("chunk").applyInArrow(lambda t: _counted(t, n, buckets), sightings.COUNTS_SCHEMA)
    rows = kept(dealt.groupBy("chunk").cogroup(sightings.levels(counted).groupBy("chunk")).applyInArrow(
        lambda t, a: _sets(t, a, n, percent, buckets), SETS_SCHEMA))
    sets = rows.where("grams is not null").dropDuplicates(["node"]).select("node", "grams") \
        .withColumn("chunk", F.pmod("node", F.lit(chunks)).cast("int")).repartition(chunks, "chunk")
    recounted = sets.groupBy("chunk").applyInArrow(lambda t: _recounted(t, buckets), sightings.COUNTS_SCHEMA)
    parts = kept(sets.groupBy("chunk").cogroup(sightings.levels(recounted).groupBy("chunk")).applyInArrow(
        lambda t, a: _parts(t, a, percent, buckets), PARTS_SCHEMA))
    fragments = parts.where("part >= 0").select(F.xxhash64("node", "part").alias("at"), "grams")
    prefixes = parts.where(F.col("part") == PREFIX).select("node", "size", "common", "alone", F.posexplode("grams").alias("i", "gram")) \
        .withColumn("place", F.col("alone") + F.col("i")).drop("i")
    links = _similar_links(prefixes, fragments, percent)
    roots = linked_groups(links)
    sets = rows.where("size > 0").groupBy("node").agg(F.min("doc_id").alias("least_id"), F.count(F.lit(1)).alias("n_same")) \
        .join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    groups = sets.groupBy("root").agg(F.min("least_id").alias("component_id"))
    known = sets.join(groups, "root").select("node", "component_id", "n_same")
    documents = rows.select("doc_id", F.when(F.col("size") > 0, F.col("node")).alias("node"), F.col("size").cast("long").alias("n_shingles"))
    return documents.join(known, "node", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
        F.coalesce("n_same", F.lit(1)).alias("n_same"))
