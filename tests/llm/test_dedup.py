"""Near-duplicate documents and embeddings against brute-force versions."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from nimbus.llm.components import components
from nimbus.llm.embedding_dedup import near_duplicate_vectors
from nimbus.llm.near_dedup import drop_near_duplicates, near_duplicates
from nimbus.llm.tables import RunTables


def groups(ids, linked):
    """The smallest id reachable from each id."""
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def shingles(text, width):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    return {tuple(words[i:i + width]) for i in range(len(words) - width + 1)} if len(words) >= width else {tuple(words)} - {()}


def texts(seed=3):
    """Random word sequences with copies that differ in a few words, a chain of
    texts of which only neighbours are similar, and odd rows."""
    random = np.random.default_rng(seed)
    word = lambda: "w" + str(random.integers(400))
    rows = []
    for _ in range(12):
        base = [word() for _ in range(int(random.integers(20, 90)))]
        for edits in [0, 0, 1, 2, 4, 8]:
            copy = list(base)
            for at in random.integers(0, len(base), edits):
                copy[at] = word()
            rows.append(" ".join(copy))
    long = [word() for _ in range(300)]
    rows += [" ".join(long[at:at + 60]) for at in range(0, 60, 4)]
    return rows + [None, None, "", " \n", "one", "One", "one two", "É é", "é é", "x " * 30_000]


@pytest.mark.parametrize("width", [1, 2, 5])
def test_documents_match_all_pairs(spark, width):
    rows = texts()
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string").repartition(5)
    sets = [shingles(t, width) for t in rows]
    linked = [(a, b) for a in range(len(rows)) for b in range(a) if sets[a] and sets[b]
              and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    label = groups(range(len(rows)), linked)
    assert sorted(map(tuple, near_duplicates(docs, width=width).collect())) == [
        (i, len(sets[i]), label[i], label[i] == i) for i in range(len(rows))]


def test_one_document_of_each_group_stays_with_all_its_columns(spark):
    rows = [(4, "a b c d e f", 1, "x"), (2, "A B C D E F", 2, None), (7, None, 3, "y"), (9, "", None, "y"), (None, "a b c d e f", 5, "z"),
            (7, None, 3, "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept int, component_id string")
    assert sorted(drop_near_duplicates(docs).collect(), key=str) == sorted(
        docs.where("doc_id is null or doc_id <> 4").collect(), key=str)
    assert drop_near_duplicates(docs.limit(0)).columns == docs.columns and drop_near_duplicates(docs.limit(0)).count() == 0


def test_components_follow_long_chains(spark):
    chain = spark.range(1, 200).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b"))
    other = spark.createDataFrame([(900, 901), (901, 900), (902, 902)], "a long, b long")
    found = {r.id: r.component for r in components(chain.union(other), RunTables(spark, "test")).collect()}
    assert found == {**{i: 0 for i in range(200)}, 900: 900, 901: 900}


def test_vectors_match_all_pairs(spark):
    random = np.random.default_rng(8)
    base = random.standard_normal((25, 32))
    near = [v + random.standard_normal(32) * scale for v in base for scale in (0, 0.05, 0.15, 0.3)]
    group = [base[0] + random.standard_normal(32) * 0.02 for _ in range(700)]
    vectors = [[float(np.float32(x)) for x in v] for v in near + group]
    # Odd rows: nothing to compare, another length, and the same direction at another scale.
    vectors += [None, [], [0.0] * 32, [1.0, None], [float("nan")] * 32, [float("inf")] * 32, [1.0, 2.0], [2.0, 4.0],
                [x * 1e30 for x in vectors[1]]]
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>").repartition(4)
    usable = [i for i, v in enumerate(vectors) if v and None not in v and np.isfinite(v).all() and np.any(v)]
    linked = []
    for size in (2, 32):
        ids = [i for i in usable if len(vectors[i]) == size]
        unit = np.array([np.array(vectors[i]) / np.abs(vectors[i]).max() for i in ids])
        unit /= np.linalg.norm(unit, axis=1, keepdims=True)
        linked += [(ids[a], ids[b]) for a, b in zip(*np.nonzero(unit @ unit.T >= 0.95)) if a != b]
    label, count = groups(range(len(vectors)), linked), np.bincount([a for a, _ in linked], minlength=len(vectors))
    assert sorted(map(tuple, near_duplicate_vectors(table).collect())) == [
        (i, count[i], label[i], label[i] == i) for i in range(len(vectors))]
