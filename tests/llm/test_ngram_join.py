"""The n-gram join against a comparison of all pairs."""

import random
import re

import numpy as np
from pyspark.sql import functions as F

from tests.oracle import data_dir

from ledgerline.llm import count_tree, ngram_join
from ledgerline.llm.bloom import build_filter

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_sets(text, size=4):
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return frozenset(tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))) if words else frozenset()


def all_pairs(rows, percent=85):
    sets = [plain_sets(text) for _, text in rows]
    parent = list(range(len(rows)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i
    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and 100 * min(len(a), len(b)) >= percent * max(len(a), len(b)) and 100 * len(a & b) >= percent * len(a | b):
                parent[root(i)] = root(j)
    smallest = {}
    for i, (doc_id, _) in enumerate(rows):
        if doc_id is not None:
            smallest[root(i)] = min(smallest.get(root(i), doc_id), doc_id)
    return [(doc_id, len(sets[i]), smallest.get(root(i)) if sets[i] else doc_id) for i, (doc_id, _) in enumerate(rows)]


def order(rows):
    return sorted(rows, key=lambda r: tuple((x is not None, x) for x in r))


def test_whole_tables(spark):
    for name in ("odd", "sf0.01"):
        rows = [tuple(r) for r in spark.read.parquet(f"{data_dir(name)}/documents.parquet").select("doc_id", "text").collect()]
        assert order(tuple(r) for r in ngram_join.near_duplicates(spark, data_dir(name)).collect()) == order(all_pairs(rows))


def test_chains_blocks_and_odd_rows(spark, monkeypatch):
    draw = random.Random(3)
    words = [f"w{draw.randrange(10**6)}" for _ in range(120)]
    rows = [(1000 - i, " ".join(words)) for i in [0]]
    for i in range(1, 60):  # each text differs from the one before in one word
        words[draw.randrange(120)] = f"v{i}"
        rows.append((1000 - i, " ".join(words)))
    rows += [(1, "One two"), (2, "one  TWO\n"), (3, "one two three"), (4, None), (5, ""), (6, " \n"), (7, "x"), (7, "x"), (None, "X"), (None, None), (8, rows[0][1])]
    rows += [(9, "again " * 100_000), (10, "again again again again")]
    documents = spark.createDataFrame([(a, b, 1) for a, b in rows], "doc_id long, text string, n_shingles int")
    want = order(all_pairs(rows))
    assert order(tuple(r) for r in ngram_join.link_texts(documents).collect()) == want
    monkeypatch.setattr(ngram_join, "BLOCK_NODES", 7)
    monkeypatch.setattr(ngram_join, "BLOCK_SHINGLES", 1000)
    assert order(tuple(r) for r in ngram_join.link_texts(documents).collect()) == want
    kept = ngram_join.drop_near_duplicates(documents)
    assert kept.columns == documents.columns
    assert order((r["doc_id"],) for r in kept.collect()) == order((r[0],) for r in want if r[0] is None or r[2] == r[0])
    assert ngram_join.link_texts(documents.limit(0)).count() == 0


def test_tree_finds_every_similar_set():
    draw = np.random.default_rng(5)
    base = draw.integers(0, 2**63, (20, 300)).astype(np.uint64)
    sets = [np.unique(np.where(draw.random(300) < 0.06 * draw.random(), draw.integers(0, 2**63, 300).astype(np.uint64), base[i % 20])) for i in range(400)]
    sizes = np.array([len(s) for s in sets])
    points = count_tree.count_vectors(np.concatenate(sets), sizes)
    tree = count_tree.CountTree(points, sizes)
    for i in range(0, 400, 13):
        found, _ = tree.search(points[i], int(sizes[i]), 85, lambda level, nodes: nodes)
        similar = {j for j in range(400) if 100 * len(np.intersect1d(sets[i], sets[j])) >= 85 * len(np.union1d(sets[i], sets[j]))}
        assert similar <= set(tree.order[found].tolist())


def test_sets_of_members_take_one_python_worker(spark):
    texts = spark.createDataFrame([(1, "one two three four five"), (2, "six seven eight nine"), (None, None)], "doc_id long, text string")
    members = build_filter(spark.range(1, 2).select(F.xxhash64("id").alias("hash")))
    found = ngram_join._sets_of_members(texts, members, 4)
    assert [len(row["grams"]) // 8 for row in found.collect()] == [2]
    assert found._jdf.queryExecution().executedPlan().toString().count("Python") == 0


def test_points_of_many_sets():
    counts = np.array([3, 0, 2] * count_tree.SETS_COUNTED)
    tokens = np.arange(counts.sum(), dtype=np.uint64) << np.uint64(56)
    points = count_tree.count_vectors(tokens, counts)
    assert (points.sum(axis=1) == counts).all() and points[-1].nonzero()[0].tolist() == sorted(int(t >> np.uint64(56)) for t in tokens[-2:])
