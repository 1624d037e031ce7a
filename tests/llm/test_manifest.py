"""Row proofs against a tree built in plain Python."""

import hashlib

from pyspark.sql import functions as F

from touchline.llm.manifest import FIELDS, fold, proof_digest, prove_rows

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, place int, proof string"


def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(row):
    return _hash(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:len(FIELDS)]))


def _tree(nodes):
    """The top, and for each leaf the other nodes of its runs."""
    others, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        tops, leaves = [], []
        for at in range(0, len(nodes), 16):
            run = nodes[at:at + 16]
            for k in range(len(run)):
                for i in below[at + k]:
                    others[i] += run[:k] + run[k + 1:]
            tops.append(_hash(*run))
            leaves.append(sum(below[at:at + 16], []))
        nodes, below = tops, leaves
    return nodes[0], others


def _rows():
    # Sizes around the powers of 16, a NULL source, NULL values, and rows that share an id or repeat as a whole.
    sizes = {None: 17, "": 1, "a": 16, "b": 256, "c": 257, "é": 4100, **{f"s{i:02}": 1 for i in range(14)}}
    rows = [(i, source, None if i % 5 else "en", i, None if i % 7 == 0 else f"Text {i} 日本", 1, "x") for source, n in sizes.items() for i in range(n)]
    return rows + [(3, "a", None, None, "", 1, "x"), (None, "a", None, None, None, 1, "x"), rows[20], rows[20]]


def test_proofs_equal_those_of_a_plain_tree(spark):
    rows = _rows()
    sources = {}
    for row in rows:
        sources.setdefault(row[1], []).append(((row[0] is not None, row[0] or 0), _leaf(row)))
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: _tree([leaf for _, leaf in sorted(sources[s])]) for s in names}
    root, upper = _tree([trees[s][0] for s in names])
    want = sorted((leaf, trees[s][0], root, _hash(*own, *above), root) for s, above in zip(names, upper)
                  for (_, leaf), own in zip(sorted(sources[s]), trees[s][1]))
    proven = prove_rows(spark.createDataFrame(rows, SCHEMA).repartition(5))
    got = proven.select("leaf", "subroot", "root", proof_digest(F.col("proof")), fold(F.col("leaf"), F.col("proof"))).collect()
    assert sorted(map(tuple, got)) == want


def test_changed_rows_miss_the_root(spark):
    docs = spark.createDataFrame(_rows()[:300], SCHEMA)
    # Deliberate corruption, made up for the test: one text arrives in capitals.
    got = docs.withColumn("got", F.when(F.col("doc_id") == 5, F.upper("text")).otherwise(F.col("text")))
    checked = prove_rows(got, {"text": "got"}).withColumn("proves", fold(F.col("received_leaf"), F.col("proof")) == F.col("root")).collect()
    assert all(r.proves == (r.doc_id != 5) for r in checked) and len(checked) == 300


def test_single_row_and_empty_table(spark):
    docs = spark.createDataFrame([(1, None, None, None, None, 0, "")], SCHEMA)
    only, = prove_rows(docs).collect()
    assert only.leaf == only.subroot == only.root == _leaf((1, None, None, None, None)) and only.proof == []
    assert prove_rows(docs.limit(0)).count() == 0
