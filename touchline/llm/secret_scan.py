"""Find secrets in texts: known patterns, and strings that pass for random.

Known patterns are key assignments, access key ids and long hexadecimal strings. Other secrets have no pattern but
are drawn at random from an alphabet. For each long string of mixed characters the smallest encoding that holds it is inferred, and
tests ask whether it could be uniform noise in that encoding: chi-squared for the frequencies of its symbols and of groups of them, the number of
runs above and below the middle of the alphabet, and the correlation of neighbours. Strings of ordinary text fail them. How strictly is set
by false-discovery control (Benjamini-Hochberg) among all strings of similar length, since short strings can fail by chance and
long ones hardly: strings that are rejected there are text, the others are reported. Strings that a known pattern covers in part aren't tested.

Everything is built from DataFrame functions; texts are read once.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.linked_groups import kept

ASSIGN = r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
KINDS = ("assign", "access", "hex", "random")

#: Strings that are tested: whole runs of at least 20 such characters with a digit and a letter among them.
RANDOM = (r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{20,}")
ENCODINGS = (
    "0123456789abcdef",
    "0123456789ABCDEF",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "0123456789abcdefghijklmnopqrstuvwxyz",
    "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_",
)

#: Characters of the blocks that texts are cut into when secrets are replaced.
BLOCK = 1000
#: The most frequent letters in words of European languages.
FREQUENT = "aehilnorst"


def once(value: Column, work: Callable[[Column], Column]) -> Column:
    """``work`` on a value that is worked out once, however often it is used there."""
    return F.element_at(F.transform(F.array(value), work), 1)


def running(values: Column, both: Callable[[Column, Column], Column]) -> Column:
    """``both`` of all values up to each place of an array that isn't empty, such as running sums. Each pass doubles the reach, so long arrays take few."""
    def reach(state: Column, turn: Column) -> Column:
        back = F.call_function("shiftleft", F.lit(1), turn)
        return F.transform(state, lambda x, i: F.coalesce(both(x, F.get(state, i - back)), x))

    return once(values, lambda v: F.aggregate(F.sequence(F.lit(0), F.ceil(F.log2(F.size(v).cast("double"))).cast("int")), v, reach))


def spans_of(text: Column, pattern: str) -> Column:
    """Start, end and text of each match, leftmost first and without overlaps, in characters."""
    nothing = F.expr("cast(array() as array<struct<start: int, end: int, match: string>>)")

    def placed(matches: Column) -> Column:
        lengths = F.zip_with(F.slice(F.split(text, pattern, -1), F.lit(1), F.size(matches)), matches, lambda gap, match: F.length(gap) + F.length(match))
        found = F.zip_with(running(lengths, lambda a, b: a + b), matches, lambda end, match: F.struct(
            (end - F.length(match)).alias("start"), end.alias("end"), match.alias("match")))
        return F.when(F.size(matches) > 0, found).otherwise(nothing)

    return once(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), placed)


def apart_from(strings: Column, known: Column) -> Column:
    """Those of ``strings`` that no span in ``known`` overlaps. All are put in order of their starts; then the known spans on either side decide."""
    ordered = F.array_sort(F.concat(strings, F.transform(known, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.lit(None).cast("string").alias("match")))))

    def free(spans: Column) -> Column:
        before = running(F.transform(spans, lambda s: F.when(s["match"].isNull(), s["end"]).otherwise(0)), F.greatest)
        after = F.reverse(running(F.reverse(F.transform(spans, lambda s: F.when(s["match"].isNull(), s["start"]).otherwise(2**31 - 1))), F.least))
        sides = F.zip_with(before, after, lambda b, a: F.struct(b.alias("before"), a.alias("after")))
        apart = F.zip_with(spans, sides, lambda s, x: F.when(s["match"].isNotNull() & (x["before"] <= s["start"]) & (x["after"] >= s["end"]), s))
        return F.filter(apart, lambda s: s.isNotNull())

    return F.when(F.size(strings) == 0, strings).otherwise(once(ordered, free))


def upper_tail(z: Column) -> Column:
    """Probability that a standard normal variable exceeds ``z`` (error below 1e-7)."""
    t = 1 / (1 + 0.2316419 * F.abs(z))
    series = t * (0.319381530 + t * (-0.356563782 + t * (1.781477937 + t * (-1.821255978 + t * 1.330274429))))
    tail = F.exp(-z * z / 2) / math.sqrt(2 * math.pi) * series
    return F.when(z >= 0, tail).otherwise(1 - tail)


def unlike_noise(bare: Column, alphabet: Column, *groups: str) -> Column:
    """Chi-squared test of how often symbols of two groups, and all others, occur: probability that uniform noise is as uneven."""
    n, k = F.length(bare).cast("double"), F.length(alphabet)
    seen, share = ([F.regexp_count(x, F.lit(g)) for g in groups] for x in (bare, alphabet))
    chi = F.lit(0.0)
    for count, symbols in [*zip(seen, share), (n - seen[0] - seen[1], k - share[0] - share[1])]:
        usual = n * symbols / k
        chi += F.when(symbols > 0, F.pow(count - usual, F.lit(2)) / usual).otherwise(0.0)
    return F.exp(-chi / 2)


def randomness(string: Column) -> Column:
    """Probability that uniform noise in the string's encoding looks as uneven as the string; small for ordinary text."""
    def tests(x: Column) -> Column:
        bare, alphabet, symbols, k, n = x["bare"], x["alphabet"], x["symbols"], x["k"].cast("double"), x["n"].cast("double")
        squares = F.aggregate(F.array_distinct(symbols), F.lit(0.0), lambda total, s: total + F.pow(F.size(F.filter(symbols, lambda y: y == s)), F.lit(2)))
        chi = (k / n * squares - n) / (k - 1)
        uneven = upper_tail((F.pow(F.greatest(chi, F.lit(0.0)), F.lit(1 / 3)) - (1 - 2 / (9 * (k - 1)))) / F.sqrt(2 / (9 * (k - 1))))
        # Names in code are made of words: few letters are frequent, and most are in lower case.
        groups = f"[{FREQUENT}]", f"[a-z&&[^{FREQUENT}]]"
        words = unlike_noise(bare, alphabet, *groups), unlike_noise(F.lower(bare), F.lower(alphabet), *groups), unlike_noise(bare, alphabet, "[a-z]", "[A-Z]")
        pairs = F.zip_with(F.slice(symbols, F.lit(1), x["n"] - 1), F.slice(symbols, F.lit(2), x["n"] - 1), lambda a, b: F.struct(a.alias("a"), b.alias("b")))
        changes = F.size(F.filter(pairs, lambda p: (2 * p["a"] < x["k"]) != (2 * p["b"] < x["k"])))
        runs = 2 * upper_tail(F.abs(changes - (n - 1) / 2) / F.sqrt((n - 1) / 4))
        middle, spread = (k - 1) / 2, (k * k - 1) / 12
        product = F.aggregate(pairs, F.lit(0.0), lambda total, p: total + (p["a"] - middle) * (p["b"] - middle))
        serial = 2 * upper_tail(F.abs(product) / (spread * F.sqrt(n - 1)))
        return F.least(F.lit(1.0), 6 * F.least(uneven, runs, serial, *words))

    def encoded(bare: Column) -> Column:
        alphabet = F.coalesce(*(F.when(F.translate(bare, a, "") == "", F.lit(a)) for a in ENCODINGS), F.lit(ENCODINGS[-2] + "-_="))
        return F.struct(bare.alias("bare"), alphabet.alias("alphabet"))

    def numbered(x: Column) -> Column:
        symbols = F.transform(F.split(x["bare"], ""), lambda c: F.instr(x["alphabet"], c) - 1)
        return F.struct(x["bare"].alias("bare"), x["alphabet"].alias("alphabet"), symbols.alias("symbols"),
                        F.length(x["alphabet"]).alias("k"), F.length(x["bare"]).alias("n"))

    return once(once(once(F.regexp_replace(string, "=+$", ""), encoded), numbered), lambda x: F.when(x["n"] < 16, 0.0).otherwise(tests(x)))


def length_class(start: Column, end: Column) -> Column:
    return F.floor(2 * F.log2((end - start).cast("double"))).cast("int")


def text_limits(tested: DataFrame, false_discovery: float) -> dict[int, float]:
    """For each length class, the largest probability at which a string still counts as text.

    Probabilities are counted in steps of a hundredth of their logarithm, so that one sorted list of a few hundred rows per class
    stands for any number of strings. Classes are half doublings of the length, so there are at most a few dozen.
    """
    steps = tested.select("length_class", F.ceil(100 * F.log10(F.greatest("p", F.lit(1e-12)))).alias("step")) \
        .groupBy("length_class", "step").agg(F.count(F.lit(1)).alias("n"))
    own = Window.partitionBy("length_class")
    rank = F.sum("n").over(own.orderBy("step")) / F.sum("n").over(own)
    limits = steps.withColumn("rank", rank).where(F.pow(F.lit(10.0), F.col("step") / 100) <= false_discovery * F.col("rank")) \
        .groupBy("length_class").agg(F.max(F.pow(F.lit(10.0), F.col("step") / 100)).alias("p"))
    return {r["length_class"]: r["p"] for r in limits.collect()}


def find_secrets(docs: DataFrame, false_discovery: float = 0.05, carry: tuple[str, ...] = ()) -> DataFrame:
    """The secrets of each text, as ``secrets``: an array of ``start``, ``kind`` (index into ``KINDS``) and ``end``, in that order.

    Takes ``doc_id`` and ``text`` and returns them per row of ``docs``: ``doc_id``, the columns named in ``carry``, and ``secrets``. Positions count characters, ends are exclusive.
    Patterns match leftmost and without overlaps within their kind; an assignment counts if its value has 8 characters or more. A random string
    is reported unless a known pattern covers a part of it. NULL and empty texts have no secrets; an empty table returns no rows.
    """
    text = F.coalesce(F.col("text"), F.lit(""))

    def known(kind: int, spans: Column) -> Column:
        return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(kind).alias("kind"), s["end"].alias("end")))

    assigned = F.filter(spans_of(text, ASSIGN), lambda s: F.length(F.regexp_extract(s["match"], ASSIGN, 2)) >= 8)
    def tested(spans: Column) -> Column:
        strings = F.transform(apart_from(spans["strings"], spans["known"]), lambda s: F.struct(
            s["start"].alias("start"), s["end"].alias("end"), length_class(s["start"], s["end"]).alias("length_class"), randomness(s["match"]).alias("p")))
        return F.struct(spans["known"].alias("known"), strings.alias("strings"))

    spans = F.struct(F.concat(known(0, assigned), known(1, spans_of(text, ACCESS)), known(2, spans_of(text, HEX))).alias("known"), spans_of(text, RANDOM).alias("strings"))
    found = kept(docs.select(F.col("doc_id").cast("long").alias("doc_id"), *carry, once(spans, tested).alias("spans")))
    limits = text_limits(found.select(F.inline("spans.strings")), false_discovery)
    limit = F.create_map(*(F.lit(x) for pair in limits.items() for x in pair)) if limits else F.create_map(F.lit(0), F.lit(0.0))
    chosen = F.filter("spans.strings", lambda s: s["p"] > F.coalesce(F.element_at(limit, s["length_class"]), F.lit(0.0)))
    return found.select("doc_id", *carry, F.array_sort(F.concat("spans.known", known(3, chosen))).alias("secrets"))


def spelled(secrets: Column) -> Column:
    """``kind:start:end`` of each secret, comma-joined."""
    names = F.array(*(F.lit(k) for k in KINDS))
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")


def redact(docs: DataFrame, false_discovery: float = 0.05) -> DataFrame:
    """``docs`` with all their columns, each secret in ``text`` replaced by its kind in brackets; ``n_chars``, if there, is brought up to date.

    Of overlapping secrets the first one's kind stands for all. A NULL text stays NULL.
    """
    # Other columns travel as one, so that their names can't clash.
    row = docs.select("doc_id", "text", F.struct(*docs.columns).alias("row"))
    found = find_secrets(row, false_discovery, carry=("row",)).withColumn("text", F.col("row")["text"])
    names = F.array(*(F.lit(f"[{k}]") for k in KINDS))

    # Pieces of the text between secrets are cut from blocks, so that a long text isn't walked through for each.
    blocks = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0))

    def piece(start: Column, end: Column) -> Column:
        first, last = F.floor(start / BLOCK).cast("int"), F.floor((end - 1) / BLOCK).cast("int")
        held = F.when(first == last, F.get("blocks", first)).otherwise(F.array_join(F.slice("blocks", first + 1, last - first + 1), ""))
        return F.when(end > start, F.substring(held, start % BLOCK + 1, end - start)).otherwise("")

    def cleaned(s: Column, i: Column) -> Column:
        done = F.coalesce(F.get("done", i - 1), F.lit(0))
        return F.when(s["start"] >= done, F.concat(piece(done, s["start"]), F.element_at(names, s["kind"] + 1))).otherwise("")

    some = F.size("secrets") > 0
    found = found.withColumn("blocks", F.when(some, blocks)).withColumn("done", F.when(some, running(F.transform("secrets", lambda s: s["end"]), F.greatest)))
    clean = F.concat(F.array_join(F.transform("secrets", cleaned), ""), piece(F.element_at("done", -1), F.length("text")))
    found = found.withColumn("text", F.when(F.size("secrets") > 0, clean).otherwise(F.col("text")))
    kept_columns = {c: F.col("row")[c] for c in docs.columns} | {"text": F.col("text")}
    if "n_chars" in docs.columns:
        kept_columns["n_chars"] = F.when(F.size("secrets") > 0, F.length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("row")["n_chars"])
    return found.select(*(column.alias(c) for c, column in kept_columns.items()))
