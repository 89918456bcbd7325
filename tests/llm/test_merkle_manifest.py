"""The manifest against a plain version that builds every tree whole."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerline.llm import merkle_manifest as merkle


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(values):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def tree(nodes):
    """The root, and for each node its steps (place, digests of the run)."""
    paths, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 16, len(nodes))) for i in range(0, len(nodes), 16)]
        for run in runs:
            for i in run:
                for m in members[i]:
                    paths[m].append((i - run[0], [nodes[j] for j in run]))
        nodes, members = [digest(*[nodes[i] for i in run]) for run in runs], [[m for i in run for m in members[i]] for run in runs]
    return nodes[0], paths


def plain_manifest(rows, changed):
    """Rows (doc_id, source, text) to (doc_id, leaf, subroot, root, proof, folded root, verified)."""
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))):
        groups[row[1]].append(row)
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree([leaf(r) for r in groups[s]]) for s in order}
    root, upper = tree([trees[s][0] for s in order])
    out = []
    for s, above in zip(order, upper, strict=True):
        for row, own in zip(groups[s], trees[s][1], strict=True):
            node, proof = leaf((*row[:2], changed(row))), ""
            for place, run in own + above:
                proof += "".join(run[:place] + run[place + 1:])
                node = digest(*run[:place], node, *run[place + 1:])
            out.append((row[0], leaf(row), trees[s][0], root, digest(proof), node, node == root))
    return sorted(out, key=str)


@pytest.mark.parametrize("sizes", [[1], [16, 17, 1], [256, 257, 300], [5000, 1, 2]])
def test_equals_plain_version(spark, sizes):
    rows = [(1000 * n + i, None if n == 1 else f"source {n}", f"Text {i}" if i % 7 else None) for n, size in enumerate(sizes) for i in range(size)]
    documents = spark.createDataFrame(rows, "doc_id long, source string, text string").repartition(5)
    copies = documents.withColumn("copy", F.when(F.col("doc_id") % 3 == 0, F.lower("text")).otherwise(F.col("text")))
    got = merkle.manifest(copies, ["doc_id", "source", "text"], received={"text": "copy"})
    expected = plain_manifest(rows, lambda r: r[2].lower() if r[0] % 3 == 0 and r[2] else r[2])
    assert sorted(map(tuple, got.collect()), key=str) == expected


def test_many_groups_and_odd_rows(spark):
    # Invented rows: 300 groups, null and repeated keys, an empty text and group, and a column of another type.
    rows = [(i, f"s{i % 300}", "x") for i in range(600)] + [(None, None, None), (None, None, "y"), (7, "", ""), (7, "", ""), (7, "é", "ü" * 100_000)]
    documents = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("leaf", F.array("text"))
    got = merkle.manifest(documents, ["doc_id", "source", "text"])
    assert sorted(map(tuple, got.collect()), key=str) == plain_manifest(rows, lambda r: r[2])
    assert merkle.manifest(documents.limit(0), ["doc_id", "text"]).count() == 0
