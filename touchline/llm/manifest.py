"""A Merkle manifest: one digest that stands for every row of a dataset, and a proof for each row.

Every row is a leaf. The leaves of a source, in order, form a tree in which each node is the digest of up to ``RUN`` nodes below it; the tops of
these trees form one more tree, whose top is the root. A row's proof holds the nodes that were hashed together with those on its way up,
so that anyone who knows the root can check the row without the others.

Only every second level is stored, in blocks of ``RUN`` squared nodes. The level between is computed again from a
block's nodes when proofs are taken from it, and never written. Texts are hashed where they are read; only digests are shuffled.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.session import checkpoint_dir

#: Nodes that are hashed together. The depth of a tree is read off a hexadecimal number, so this stays 16.
RUN = 16
#: Levels from one stored level to the next.
STEP = 2
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
PROOF = "array<struct<left: string, right: string>>"


def leaf_digest(*values: Column) -> Column:
    """Digest of a row's values, each written as its length in bytes, a colon and its text; NULL as a dash."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof give."""
    return F.aggregate(proof, leaf, lambda below, s: F.sha2(F.concat(s["left"], below, s["right"]), 256))


def proof_digest(proof: Column) -> Column:
    return F.sha2(F.array_join(F.transform(proof, lambda s: F.concat(s["left"], s["right"])), ""), 256)


def _in_order(rows: DataFrame, order: list[str], path: str) -> DataFrame:
    """Write the rows sorted, and add each one's ``place`` in the whole order, from 0."""
    rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id()).write.parquet(path)
    written = rows.sparkSession.read.parquet(path)
    part = F.shiftright("_at", 33)
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = written.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_size")) \
        .select("_part", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_start"))
    # One row per written partition.
    return written.join(F.broadcast(starts), part == F.col("_part")) \
        .withColumn("place", F.col("_start") + F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))).drop("_at", "_part", "_start")


def _parents(nodes: Column) -> Column:
    """Digest of each run of nodes."""
    runs = F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / RUN).cast("int"))
    return F.transform(runs, lambda i: F.sha2(F.array_join(F.slice(nodes, i * RUN + 1, F.lit(RUN)), ""), 256))


def _others(nodes: Column, place: Column) -> Column:
    """The other nodes of a node's run, before and after it."""
    at = place % RUN
    return F.struct(F.array_join(F.slice(nodes, place - at + 1, at), "").alias("left"),
                    F.array_join(F.slice(nodes, place + 2, RUN - 1 - at), "").alias("right"))


class _Trees:
    """Trees over numbered leaves: the stored levels, and the top of each tree.

    ``leaves`` has ``tree``, ``size`` (leaves of the tree), ``place`` (in it, from 0), ``digest`` and the columns of ``carry``.
    """

    def __init__(self, leaves: DataFrame, path: str, carry: tuple[str, ...] = ()):
        self.levels, self.carry, read = [], carry, leaves.sparkSession.read
        # Levels above the leaves: the least power of 16 that holds all of them.
        nodes = leaves.withColumn("height", F.when(F.col("size") == 1, 0).otherwise(F.length(F.hex(F.col("size") - 1))))
        tops = []
        while True:
            level = len(self.levels)
            wide = nodes.groupBy("tree", F.shiftright("place", 4 * STEP).alias("block")).agg(
                F.first("height").alias("height"), F.array_sort(F.collect_list(F.struct("place", "digest", *(carry if level == 0 else ())))).alias("nodes"))
            wide.write.parquet(f"{path}/{level}")
            blocks = read.parquet(f"{path}/{level}").withColumn("digests", F.col("nodes.digest"))
            self.levels.append(blocks)
            inner = blocks.select("tree", "block", "height", F.when(F.col("height") > 0, _parents(F.col("digests"))).otherwise(F.col("digests")).alias("inner"))
            above = inner.select("tree", F.col("block").alias("place"), F.greatest(F.col("height") - STEP, F.lit(0)).alias("height"), F.col("height").alias("left"),
                                 F.when(F.col("height") > 1, _parents(F.col("inner"))[0]).otherwise(F.col("inner")[0]).alias("digest"))
            tops.append(above.where(F.col("left") <= STEP).select("tree", F.lit(level).alias("level"), F.col("digest").alias("top")))
            nodes = above.where(F.col("left") > STEP).drop("left")
            if blocks.where(F.col("height") > STEP).isEmpty():
                break
        self.tops = tops[0]
        for more in tops[1:]:
            self.tops = self.tops.unionByName(more)

    def proofs(self, above: DataFrame) -> DataFrame:
        """Each leaf with its proof, given one row per tree: ``tree``, ``level``, ``proof`` (from the top on) and ``top``."""
        found = None
        for level in reversed(range(len(self.levels))):
            start = above.where(F.col("level") == level).select("tree", F.lit(0).cast("long").alias("block"), "proof", "top")
            known = start if found is None else start.unionByName(found.select("tree", F.col("place").alias("block"), "proof", "top"))
            blocks = self.levels[level].join(known, ["tree", "block"]) \
                .withColumn("inner", F.when(F.col("height") > 1, _parents(F.col("digests"))))

            def proven(node: Column, place: Column) -> Column:
                own = F.when(F.col("height") > 1, F.array(_others(F.col("digests"), place), _others(F.col("inner"), F.floor(place / RUN).cast("int")))) \
                    .when(F.col("height") == 1, F.array(_others(F.col("digests"), place))).otherwise(F.array().cast(PROOF))
                kept = ["place", "digest", *(self.carry if level == 0 else ())]
                return F.struct(*(node[c].alias(c) for c in kept), F.concat(own, F.col("proof")).alias("proof"))

            found = blocks.select("tree", "top", F.inline(F.transform("nodes", proven)))
        return found


def prove_rows(docs: DataFrame, received: dict[str, str] | None = None) -> DataFrame:
    """Each row's leaf and its proof, up to the root of the whole dataset.

    Takes the columns of ``FIELDS``; others are left alone. Leaves are ordered by ``doc_id`` within their ``source``, sources by their names' bytes, NULL first in both;
    rows that share an id are ordered by their leaves. ``received`` names, for some of the fields, a column with the value as someone else got it:
    ``received_leaf`` is the leaf of that version of the row, and equal to ``leaf`` where nothing differs.

    Returns, per row of ``docs``: ``doc_id``, ``source``, ``leaf``, ``received_leaf``, ``subroot`` (its source's top), ``root`` and ``proof``: for each level the digests
    before and after the row's own, joined. Rows that repeat as a whole are leaves of their own. An empty table returns no rows.
    """
    spark, received = docs.sparkSession, received or {}
    folder = f"{checkpoint_dir(spark)}/manifest-{uuid.uuid4().hex}"
    own, theirs = [docs[c] for c in FIELDS], [docs[received.get(c, c)] for c in FIELDS]
    same = F.lit(True)
    for a, b in zip(own, theirs):
        same = same & a.eqNullSafe(b)
    # A received leaf is kept only where it differs, and the row number keeps equal rows in one order.
    docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["source"].cast("string").alias("source"), leaf_digest(*own).alias("digest"),
                F.when(~same, leaf_digest(*theirs)).alias("received_leaf"), F.monotonically_increasing_id().alias("row")).write.parquet(f"{folder}/leaves")
    leaves = _in_order(spark.read.parquet(f"{folder}/leaves"), ["source", "doc_id", "digest", "row"], f"{folder}/ordered")
    sizes = leaves.groupBy("source").agg(F.count(F.lit(1)).alias("size"), F.min("place").alias("first"))
    sources = _in_order(sizes, ["source"], f"{folder}/sources").withColumnRenamed("place", "tree").withColumnRenamed("source", "_source")
    placed = leaves.join(sources, F.col("source").eqNullSafe(F.col("_source"))).withColumn("place", F.col("place") - F.col("first"))
    trees = _Trees(placed.select("tree", "size", "place", "digest", "doc_id", "source", "received_leaf"), f"{folder}/trees", ("doc_id", "source", "received_leaf"))

    n_sources = sources.count()
    whole = _Trees(trees.tops.select(F.lit(0).cast("long").alias("tree"), F.lit(n_sources).cast("long").alias("size"), F.col("tree").alias("place"),
                                     F.col("top").alias("digest"), "level"), f"{folder}/whole", ("level",))
    upper = whole.proofs(whole.tops.withColumn("proof", F.array().cast(PROOF)))
    found = trees.proofs(upper.select(F.col("place").alias("tree"), "level", "proof", F.struct(F.col("digest").alias("subroot"), F.col("top").alias("root")).alias("top")))
    return found.select("doc_id", "source", F.col("digest").alias("leaf"), F.coalesce("received_leaf", "digest").alias("received_leaf"), "top.subroot", "top.root", "proof")
