"""Document operators against brute-force versions, on small invented texts with odd rows."""

import collections
import hashlib
import os
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from touchline.llm.decontamination import Items, drop_leaked, find_leaks, leaks, tile, tile_repetitive
from touchline.llm.earlier_copies import longest_previous, remove_earlier_copies
from touchline.llm.mixing import mix_sources
from touchline.llm.ngram_join import GramSets, link_similar_documents
from touchline.llm.quality_model import Pair, Shard, drop_junk, judge
from touchline.llm.repeated_passages import remove_repeated_passages
from touchline.llm.secret_scan import ACCESS, ASSIGN, HEX, KINDS, find_secrets, redact
from touchline.llm.sightings import short_keys
from touchline.llm.token_counts import count_tokens

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# The last columns have names that the operators use themselves.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, gram string, node int, chunk string, known int, secrets int, size int, target string, place int"


def _texts():
    """Made up for the test: shared passages, near copies, runs of one word, blanks only, other scripts, one long text."""
    draw = random.Random(5)
    words = [draw.choice(["ka", "lo", "mi", "ru", "té", "日本"]) + draw.choice(["na", "so", "vi", ""]) + str(i % 37) for i in range(400)]
    def some(n):
        return [draw.choice(words) for _ in range(n)]
    passage, base = some(60), some(120)
    texts = [None, "", "  \n\t ", "one", "One", "one two three four", "aaaa " * 90, "x" * 300, "  odd space " * 30]
    texts += [" ".join(some(30) + passage + some(20)) for _ in range(4)]
    for i in range(12):
        near = list(base)
        for _ in range(i % 4):
            near[draw.randrange(len(near))] = "edited%d" % i
        texts.append(" ".join(near))
    texts += [" ".join(some(9000)), " ".join(base), " ".join(base)]
    return texts


@pytest.fixture(scope="module")
def rows():
    texts = _texts()
    made = [(i, t, "en", "ab"[i % 2] if i % 5 else None, None, "g", 1, "c", 1, 1, 1, "t", 1) for i, t in enumerate(texts)]
    return made + [(3, "one", "en", "b", None, "g", 1, "c", 1, 1, 1, "t", 1)] * 2 + [(None, texts[10], *[None] * 11)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeated_passages(docs, rows, nothing):
    texts = [WORD.findall(r[1] or "") for r in rows]
    seen = collections.Counter(tuple(w[i:i + 35]) for w in texts for i in range(len(w) - 34))
    expected = []
    for row, words in zip(rows, texts):
        gone = {j for i in range(len(words) - 34) if seen[tuple(words[i:i + 35])] > 1 for j in range(i, i + 35)}
        expected.append((row[0], len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    got = [(r.doc_id, r.n_words, r.n_removed, r.text) for r in remove_repeated_passages(docs).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert remove_repeated_passages(nothing).count() == 0


def test_earlier_copies(docs, rows, nothing):
    first: dict[bytes, float] = {}
    data = [(float("inf") if r[0] is None else r[0], r[0], (r[1] or "").encode()) for r in rows]
    for rank, _, text in data:
        for i in range(len(text) - 49):
            first[text[i:i + 50]] = min(rank, first.get(text[i:i + 50], rank))
    expected = []
    for rank, doc_id, text in data:
        gone = {j for i in range(len(text) - 49) if first[text[i:i + 50]] < rank for j in range(i, i + 50)}
        expected.append((doc_id, len(text), len(gone), sum(j - 1 not in gone for j in gone), bytes(b for j, b in enumerate(text) if j not in gone)))
    got = [(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_earlier_copies(docs).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert remove_earlier_copies(nothing).count() == 0


def test_similar_documents(docs, rows, nothing):
    lower = {c: c + 32 for c in range(65, 91)}
    sets = []
    for r in rows:
        words = WORD.findall((r[1] or "").translate(lower))
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    expected = []
    for i, r in enumerate(rows):
        ids = [s[0] for s, g in zip(rows, group) if g == group[i] and s[0] is not None]
        expected.append((r[0], len(sets[i]), min(ids) if sets[i] else r[0]))
    got = [(r.doc_id, r.n_shingles, r.component_id) for r in link_similar_documents(docs).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert link_similar_documents(nothing).count() == 0


def test_token_counts_match_the_library(docs, rows, nothing):
    import os

    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    expected = [(r[0], len((r[1] or "").encode()), len(library.encode(r[1] or ""))) for r in rows]
    assert sorted(map(tuple, count_tokens(docs).collect()), key=str) == sorted(expected, key=str)
    assert count_tokens(nothing).count() == 0


def test_leaks_are_found_in_any_order(spark, docs, rows, nothing):
    item = rows[24 - 15][1].split()[30:90]  # the shared passage
    items = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, "too short"), (4, " ".join(f"other{i}" for i in range(40)))], "item_id long, text string")
    swapped = spark.createDataFrame([(100, " ".join(["Before"] + item[30:] + ["between"] + item[:30]))], "doc_id long, text string")
    held = {r[0] for r in rows if " ".join(item) in (r[1] or "")}
    assert {(r.doc_id, r.item_id) for r in find_leaks(docs, items).collect()} == {(d, 1) for d in held}
    assert [tuple(r) for r in find_leaks(swapped, items).collect()] == [(100, 1, 60, 60)]
    assert drop_leaked(docs, items).count() == sum(r[0] not in held for r in rows)
    assert find_leaks(nothing, items).count() == 0
    assert find_leaks(docs, items.limit(0)).count() == 0


def _tiled(text, item, seed_words):
    """Greedy string tiling by trying every pair of places."""
    text, item, total = list(text), list(item), 0
    while True:
        best = (0, 0, 0)
        for i in range(len(text)):
            for j in range(len(item)):
                n = 0
                while i + n < len(text) and j + n < len(item) and text[i + n] == item[j + n] is not None:
                    n += 1
                best = max(best, (n, j - i, -i))
        n, apart, i = best
        if n < seed_words:
            return total
        text[-i:-i + n], item[apart - i:apart - i + n] = [None] * n, [None] * n
        total += n


@pytest.mark.parametrize("seed", range(12))
def test_tiles_equal_those_of_brute_force(seed):
    draw = np.random.default_rng(seed)
    text, item = (draw.integers(0, 1 + seed % 4, n).astype(np.uint64) for n in (40, 25))
    here, there = np.nonzero((np.lib.stride_tricks.sliding_window_view(text, 3)[:, None] == np.lib.stride_tricks.sliding_window_view(item, 3)).all(axis=2))
    assert tile(here, there, 3) == tile_repetitive(text, item, 3) == _tiled(text.tolist(), item.tolist(), 3)


def test_repetitive_texts_are_tiled_in_bounded_memory():
    items = Items(pa.table({"item_id": [1, 2], "text": ["again " * 1000, "again " * 4 + "and other words"]}), 5)
    assert list(leaks(pa.array(["x", "again " * 1_000_000]), items, 5, 0.6)) == [(1, 0, 1000)]


def test_longest_previous_factors_equal_those_of_brute_force():
    draw = np.random.default_rng(4)
    data, starts, width = draw.integers(97, 99, 400).astype(np.uint8), np.arange(385), 16
    docs = draw.integers(0, 9, len(starts))

    def common(i, j):
        return next((n for n in range(width) if data[i + n] != data[j + n]), width)

    expected = [max((common(i, j) for j in starts[docs < docs[i]]), default=0) for i in starts]
    assert longest_previous(data, starts, docs, width).tolist() == expected


def test_mix_meets_its_targets(docs, rows, nothing):
    mixed = mix_sources(docs).collect()
    assert len(mixed) == len(rows)
    size, taken = collections.Counter(), collections.Counter()
    for r in mixed:
        assert 0 <= r.taken <= 3 * r.size
        size[r.source] += r.size
        taken[r.source] += r.taken
    targets = {r.source: r.target for r in mixed}
    assert sum(targets.values()) == pytest.approx(sum(size.values()))
    assert all(abs(taken[s] - t) <= 0.5 and t <= 3 * size[s] for s, t in targets.items())
    assert sorted(map(str, mixed)) == sorted(map(str, mix_sources(docs.repartition(3)).collect()))
    assert mix_sources(nothing).count() == 0
    assert mix_sources(docs, carry=("size", "place", "chunk")).columns == ["doc_id", "source", "place", "chunk", "size", "source_size", "target", "taken"]


def test_targets_follow_the_weights(spark):
    # Weights 5, 2 and 1, repeating: of 800 words "b" may have 3 * 20, and the others share the rest by 5, 1 and 5.
    sizes = {"a": 400, "b": 20, "c": 180, None: 200}
    table = spark.createDataFrame([(i, "w " * 10, source) for source, n in sizes.items() for i in range(n // 10)], "doc_id long, text string, source string")
    targets = {r.source: r.target for r in mix_sources(table).select("source", "target").distinct().collect()}
    assert targets == pytest.approx({"a": 740 * 5 / 11, "b": 60, "c": 740 / 11, None: 740 * 5 / 11})


def test_secrets(spark, nothing):
    # Invented credentials, made up for the test.
    draw = random.Random(1)
    noise = "".join(draw.choice("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789") for _ in range(48))
    texts = ["é password = 'hunter2hunter2' end", "token: short", "AKIA" + "Q7" * 8 + " x", "id " + "0a1b" * 10, f"see {noise} there", "thethethethetheanditis1and2thethethe", None, ""]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [(KINDS[s.kind], s.start, s.end) for s in r.secrets] for r in find_secrets(table).collect()}
    assert found == {0: [("assign", 2, 28)], 1: [], 2: [("access", 0, 20)], 3: [("hex", 3, 43)], 4: [("random", 4, 52)], 5: [], 6: [], 7: []}
    clean = {r.doc_id: r.text for r in redact(table).collect()}
    assert clean[0] == "é [assign]' end" and clean[4] == "see [random] there" and clean[6] is None
    assert find_secrets(nothing).count() == 0


def test_known_patterns_and_redaction_equal_plain_ones(spark):
    # Invented credentials, made up for the test.
    draw = random.Random(8)
    parts = ["password=", "token: '", "API_KEY = ", "AKIA" + "Z9" * 7, "0af3" * 9, "é", "日本 ", "\n", " ", "longvalue1", "short", "plain words ", "secret:" + "ab12" * 10]
    texts = ["".join(draw.choice(parts) for _ in range(draw.randrange(60))) for _ in range(60)] + [f"{'x y ' * 700}token: {'q' * 2500} {'z ' * 900}"]
    patterns = [re.compile(p.replace("((?i)", "((?i:").replace("api_?key)", "api_?key))") if p == ASSIGN else p) for p in (ASSIGN, ACCESS, HEX)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    clean = {r.doc_id: r.text for r in redact(table).collect()}
    for r in find_secrets(table).collect():
        known = sorted((m.start(), kind, m.end()) for kind, p in enumerate(patterns) for m in p.finditer(texts[r.doc_id]) if kind or len(m[2]) >= 8)
        assert [tuple(s) for s in r.secrets if s.kind < 3] == known
        assert not [s for s in r.secrets if s.kind == 3 and any(a < s.end and s.start < b for a, _, b in known)]
        left, at = "", 0
        for start, kind, end in r.secrets:
            left += texts[r.doc_id][at:start] + f"[{KINDS[kind]}]" if start >= at else ""
            at = max(at, end)
        assert clean[r.doc_id] == left + texts[r.doc_id][at:]


def test_many_keys_in_one_text_and_names_in_code(spark):
    # Invented keys, made up for the test.
    draw = random.Random(2)
    keys = " ".join(f"{draw.getrandbits(160):040x}" for _ in range(50_000))
    table = spark.createDataFrame([(0, keys), (1, "getUserAccountById2FromDatabase chapter1section2paragraph3")], "doc_id long, text string")
    assert {r.doc_id: len(r.secrets) for r in find_secrets(table).collect()} == {0: 50_000, 1: 0}


def test_redaction_keeps_other_columns(docs):
    assert sorted(map(str, redact(docs).collect())) == sorted(map(str, docs.collect()))


def test_words_that_differ_like_their_own_reverse(spark):
    # Made up for the test: two words of 1,024 letters that a running sum modulo a power of 2 can't tell apart.
    turns = [bin(i).count("1") % 2 for i in range(1024)]
    one, other = ("".join(letters[t] for t in turns) for letters in ("ab", "ba"))
    around = [f"w{i}" for i in range(40)]
    texts = [" ".join(around[:20] + [word] + around[20:]) for word in (one, other)] + [f"{one} {other}"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert all(r.n_removed == 0 for r in remove_repeated_passages(table).collect())
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    assert {r.doc_id: r.n_tokens for r in count_tokens(table).collect()} == {i: len(library.encode(t)) for i, t in enumerate(texts)}
    pair = spark.createDataFrame([(0, one), (1, other)], "doc_id long, text string")
    assert {r.component_id for r in link_similar_documents(pair).collect()} == {0, 1}


def test_smallest_hashes_fill_all_buckets():
    smallest = np.random.default_rng(0).integers(0, 1 << 63, (100_000, 35), dtype=np.uint64).min(axis=1)
    share = np.bincount((short_keys(smallest, 16) >> np.uint64(32)).astype(int), minlength=16) / 100_000
    assert share.max() < 1.1 / 16


def test_fluent_text_stays_and_junk_goes(spark, data_dir, nothing):
    documents, labels = (spark.read.parquet(f"{data_dir}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    judged = judge(documents, labels).join(labels, "doc_id").where("quality is not null").groupBy("quality", "toxic").avg("perplexity").collect()
    assert judged
    kept = drop_junk(documents, labels)
    assert kept.columns == documents.columns
    shares = {(r.quality, r.toxic): r.share for r in labels.join(kept.select("doc_id", "text"), "doc_id", "left")
              .groupBy("quality", "toxic").agg({"*": "count", "text": "count"}).selectExpr("quality", "toxic", "`count(text)` / `count(1)` as share").collect()}
    assert shares[1, 0] > 0.98 and shares[0, 0] < 0.15
    assert judge(nothing, labels).count() == 0


def test_abuse_is_found_in_texts_without_labels(spark, data_dir):
    documents, labels = (spark.read.parquet(f"{data_dir}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    fold = "pmod(xxhash64(doc_id, 'fold'), 5) = 0"
    judged = judge(documents, labels.where(f"not {fold}"))
    unseen = {(r.quality, r.toxic): r.share for r in judged.join(labels.where(fold), "doc_id").where("lang = 'en'")
              .groupBy("quality", "toxic").agg(F.avg(F.col("fluent").cast("int")).alias("share")).collect()}
    assert unseen[1, 1] < 0.1 and unseen[1, 0] > 0.97
    without_toxic = judge(documents, labels.where("toxic = 0"))
    assert without_toxic.where("abuse > 0").count() == 0 and without_toxic.where("fluent").count() > 0


def test_long_clean_texts_are_not_abusive(spark, data_dir):
    documents, labels = (spark.read.parquet(f"{data_dir}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    fold = "pmod(xxhash64(doc_id, 'fold'), 5) = 0"
    # Made up for the test: all clean texts of a language that the models haven't seen, as one document.
    joined = documents.join(labels.where(f"{fold} and quality = 1 and toxic = 0"), "doc_id").groupBy("lang") \
        .agg(F.concat_ws(" ", F.collect_list("text")).alias("text")).select((-1 - F.pmod(F.xxhash64("lang"), F.lit(1000))).alias("doc_id"), "lang", "text")
    judged = judge(documents.select("doc_id", "lang", "text").unionByName(joined), labels.where(f"not {fold}")).where("doc_id < 0").collect()
    assert len(judged) == 4
    assert all(r.fluent for r in judged), judged


def test_ngram_sets_take_memory_for_a_slice_at_a_time():
    words = np.random.default_rng(0).integers(0, 1 << 20, (4000, 200))
    docs = pa.table({"doc_id": range(4000), "text": [" ".join(map(str, w)) for w in words]})
    tracemalloc.start()
    sets = GramSets(docs, 5)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(sets.grams) == 4000 * 196
    assert peak < 16 * docs.nbytes


def test_ngram_sets_keep_no_words():
    words = np.random.default_rng(0).integers(0, 1 << 20, (16000, 80))
    docs = pa.table({"doc_id": range(16000), "text": [" ".join(map(str, w)) for w in words]})
    tracemalloc.start()
    sets = GramSets(docs, 5)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(sets.grams) == 16000 * 76
    assert peak < 6 * docs.nbytes


def test_scores_take_memory_for_some_ngrams_at_a_time():
    grams = np.random.default_rng(0).integers(0, 1 << 40, 1 << 20)
    known = pa.table({"size": np.full(1000, 5, "i1"), "gram": grams[-1000:], "nats": np.full(1000, -3, "f4"), "weight": np.full(1000, -1, "f4")})
    pair = Pair(Shard(known, 0, 1), Shard(known.slice(0, 500), 0, 1))
    tracemalloc.start()
    nats, abuse = pair.score(grams)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (nats[-1000:] == 3).all() and (nats[:-1000] > 5).all()
    assert (abuse[-1000:] == 0).all()
    assert peak < 6 * grams.nbytes
