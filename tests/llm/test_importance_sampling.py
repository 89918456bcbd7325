"""Importance resampling against a plain version of the same sums."""

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from tests.oracle import data_dir

from ledgerline.llm import importance_sampling as sampling


def features(text, longest):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    found = [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return [zlib.crc32(f.encode()) % sampling.BUCKETS for f in found], len(words)


def plain_resample(documents, target, longest):
    """The expected rows (key, features, weight, score, rank) of documents given as (key, text)."""
    source, wanted = Counter(), Counter()
    for counter, texts in ((source, [t for _, t in documents]), (wanted, target)):
        for text in texts:
            counter.update(features(text, longest)[0])
    total, size = sum(source.values()), sampling.BUCKETS
    gain = [math.floor(1000 * math.log((wanted[b] + 1.0) * (total + size) / ((source[b] + 1.0) * (sum(wanted.values()) + size)))) for b in range(size)]
    rows, eligible = [], []
    for key, text in documents:
        found, words = features(text, longest)
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"2024:{key}".encode()).hexdigest()[:8], 16)
        score = None if key is None else weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append((key, len(found), weight, score))
        if words >= 20 and score is not None:
            eligible.append((-score, key))
    ranks = {key: i + 1 for i, (_, key) in enumerate(sorted(eligible)[:10 * len(eligible) // 100])}
    return Counter((*row, ranks.get(row[0])) for row in rows)


@pytest.mark.parametrize("longest", [1, 2])
def test_equals_plain_version(spark, longest):
    folder = data_dir("sf0.01")
    documents, benchmark = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "benchmark"))
    got = sampling.resample(documents, benchmark, longest=longest).select("doc_id", "n_features", "weight", "score", "rank")
    expected = plain_resample([(r[0], r[1]) for r in documents.select("doc_id", "text").collect()],
                              [r[0] for r in benchmark.select("text").collect()], longest)
    assert Counter(map(tuple, got.collect())) == expected


def test_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(sampling, "PIECE_BYTES", 64)
    # Invented texts: null, empty, without words, not ASCII, and long enough to be cut.
    texts = [None, "", " .,!", "Ünïcode WÖRDER ßtraße 東京", "The quick brown fox " * 50, "same text here " * 10, "same text here " * 10]
    rows = [(i, t, {"a": 1}) for i, t in enumerate(texts)] + [(None, "word " * 30, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, rank map<string,int>")
    target = spark.createDataFrame([("the quick fox",), (None,)], "text string")
    for longest in (1, 3):
        got = sampling.resample(documents, target, longest=longest, percent=10).select("doc_id", "n_features", "weight", "score", "rank").collect()
        assert Counter(map(tuple, got)) == plain_resample([r[:2] for r in rows], ["the quick fox"], longest)
    assert sampling.resample(documents.limit(0), target).count() == 0
    assert sampling.resample(documents, target.limit(0), percent=100).filter("rank is not null").count() == 3
