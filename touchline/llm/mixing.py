"""Mix sources to target weights, by whole epochs and one exact cut per source.

Documents get hash-random keys, so that any run of keys is a random sample. Each source's keys are cut into
ranges of a few thousand documents. The words of the ranges are summed first, and the running sums of
ranges show in which one a source's budget ends, and those of the documents in that range where exactly. The mix takes whole epochs of a
source, then the documents up to that cut.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.linked_groups import filed

WORD = r"[^\x20\x09-\x0D]+"
#: Documents per key range, on average.
RANGE_DOCS = 4096


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most_epochs: int) -> DataFrame:
    """Add ``target`` to one row per source with its ``source_size``.

    Sources in order of their name, NULL last, take the weights in turn. Together they get ``share`` of all words by weight, but none more than
    ``most_epochs`` times its own; what is over goes to the others by weight.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weighed = sizes.withColumn("weight", F.element_at(
        F.array(*(F.lit(float(w)) for w in weights)), ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int")))
    # All sources below their limit get the same words per weight: what is left after the full ones, over the weight that is left.
    weighed = weighed.withColumn("limit", F.col("source_size") * F.lit(float(most_epochs))).withColumn("full_at", F.col("limit") / F.col("weight"))
    before = Window.orderBy("full_at", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(0))
    rate = (F.sum("source_size").over(everything) * F.lit(share) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) \
        / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    weighed = weighed.withColumn("rate", rate)
    found = F.min(F.when(F.col("rate") <= F.col("full_at"), F.struct("full_at", "rate"))).over(everything)["rate"]
    return weighed.withColumn("target", F.coalesce(F.least("limit", found * F.col("weight")), F.col("limit"))) \
        .select("source", "source_size", "target", "n_docs")


def source_cuts(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.0, most_epochs: int = 3, seed: int = 7) -> DataFrame:
    """Where each source's last epoch ends: one row per source.

    Returns ``source``, ``source_size``, ``target``, ``epochs`` (whole ones), ``cut`` (key, id and size of the last document that the mix takes words of in the last epoch; NULL
    for none) and ``part`` (how many of its words). Only keys and sizes are shuffled.
    """
    sized = filed(docs.select("source", size_of(F.col("text")).alias("size"), place_of(docs, seed).alias("place")))
    sources = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_docs")),
                             weights, share, most_epochs)
    sources = filed(sources.withColumn("budget", F.round("target").cast("long")).withColumn("epochs", F.coalesce(F.try_divide("budget", "source_size").cast("long"), F.lit(0)))
                    .withColumnRenamed("source", "_source"))
    # Rows that repeat as a whole have one place, and share what is taken there.
    places = sized.groupBy("source", "place").agg(F.count(F.lit(1)).alias("copies")).join(sources, F.col("source").eqNullSafe(F.col("_source"))) \
        .withColumn("range", F.shiftright(F.shiftrightunsigned("place.key", 33) * F.ceil(F.col("n_docs") / RANGE_DOCS), 31)) \
        .withColumn("words", F.col("place.size") * F.col("copies"))
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = places.groupBy("source", "range", "budget", "epochs", "source_size").agg(F.sum("words").alias("words")) \
        .withColumn("left", F.col("budget") - F.col("epochs") * F.col("source_size") - F.coalesce(F.sum("words").over(earlier), F.lit(0)))
    # The cut lies in the last range for which words are left.
    last = ranges.where("left > 0").groupBy(F.col("source").alias("_last_source")).agg(F.max("range").alias("_last"), F.max_by("left", "range").alias("left"))
    within = Window.partitionBy("source").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    cuts = places.join(last, F.col("source").eqNullSafe(F.col("_last_source")) & (F.col("range") == F.col("_last"))) \
        .withColumn("left", F.col("left") - F.coalesce(F.sum("words").over(within), F.lit(0))).where("left > 0") \
        .groupBy(F.col("source").alias("_cut_source")).agg(F.max("place").alias("cut"), F.max_by(F.struct("left", "copies"), "place").alias("at"))
    part = F.least(F.col("cut.size"), F.round(F.col("at.left") / F.col("at.copies")).cast("long"))
    return sources.join(cuts, F.col("_source").eqNullSafe(F.col("_cut_source")), "left") \
        .select(F.col("_source").alias("source"), "source_size", "target", "epochs", "cut", part.alias("part"))


def size_of(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def place_of(docs: DataFrame, seed: int) -> Column:
    """A document's place in the random order of its source."""
    doc_id = docs["doc_id"].cast("long")
    return F.struct(F.xxhash64(doc_id, docs["text"], F.lit(seed)).alias("key"), doc_id.alias("doc_id"), size_of(docs["text"]).alias("size"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.0, most_epochs: int = 3,
                seed: int = 7, carry: tuple[str, ...] = ()) -> DataFrame:
    """How many words of each document the mix takes.

    Takes ``doc_id``, ``text`` and ``source``, and returns, per row of ``docs``: ``doc_id``, ``source``, the columns named in ``carry``, ``size`` (words; 0 for NULL and
    empty texts), ``source_size``, ``target`` (its source's words in the mix) and ``taken``: full epochs times its size, plus what the last epoch takes of it. The
    document at a source's cut gives its first words only, so a source's ``taken`` adds up to its rounded target; rows that repeat as a whole at the cut give
    the same number each, so there it can miss by half a word per copy. Reruns agree. A NULL source is a source of its own. An empty table returns no rows. Carried columns with the
    name of a result are left out.

    The cuts are found from sizes alone, and then applied to the rows where they are; texts are never shuffled.
    """
    results = ["size", "source_size", "target", "taken"]
    cuts = filed(source_cuts(docs, weights, share, most_epochs, seed))
    cuts = cuts.select(F.col("source").alias("_source"), F.struct(*(c for c in cuts.columns if c != "source")).alias("_cut"))
    placed = docs.withColumn("_place", place_of(docs, seed)).join(cuts, docs["source"].eqNullSafe(F.col("_source")))
    size, cut = F.col("_place.size"), F.col("_cut.cut")
    last = F.when(F.col("_place") < cut, size).when(F.col("_place") == cut, F.col("_cut.part")).otherwise(0)
    return placed.select(F.col("_place.doc_id").alias("doc_id"), docs["source"], *(docs[c] for c in carry if c not in results), size.alias("size"), F.col("_cut.source_size").alias("source_size"),
                         F.col("_cut.target").alias("target"), (F.col("_cut.epochs") * size + last).cast("long").alias("taken"))
