"""Stupid-backoff scores against a plain count."""

import math
import re
from collections import Counter, defaultdict

import pytest

from tests.oracle import data_dir

from ledgerline.llm import language_model


def plain(rows, size):
    texts = [(i, re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in t or ""))) for i, t in rows]
    counts = Counter(w for _, words in texts for w in words)
    assert size >= len(counts)
    pairs = Counter(p for _, words in texts for p in zip(words, words[1:]))
    total, sums = sum(counts.values()), defaultdict(lambda: [0, 0.0])
    for doc_id, words in texts:
        sums[doc_id][0] += len(words)
        for before, word in zip([None, *words], words):
            share = counts[word] / total
            times = pairs[before, word]
            sums[doc_id][1] += math.log(share if before is None else times / counts[before] if times > 1 else 0.4 * share)
    return sums


def check(got, want):
    assert len(got) == len(want)
    for r in got:
        assert r["n_words"] == want[r["doc_id"]][0] and r["log_score"] == pytest.approx(want[r["doc_id"]][1], abs=1e-6)


def test_scores_of_whole_table(spark, monkeypatch):
    monkeypatch.setattr(language_model, "HOT", 8)
    monkeypatch.setattr(language_model, "PART_PAIRS", 20_000)
    folder = data_dir("sf0.001")
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    check(language_model.document_scores(spark, folder).collect(), plain(rows, 500_000))


def test_odd_rows(spark):
    rows = [(1, "a b a b c"), (1, "a b"), (None, "B a"), (None, None), (2, ""), (3, None), (4, "a " * 200_000)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    check(language_model.score_texts(documents).collect(), plain(rows, 500_000))
    assert language_model.score_texts(documents, vocabulary=1).filter("doc_id = 2 AND mean_score IS NULL AND log_score = 0").count() == 1
    assert language_model.score_texts(documents.limit(0)).count() == 0


def test_rare_words_keep_their_own_counts(spark):
    # Invented texts: rare words that repeat, open texts, and stand next to frequent and to rare ones.
    rows = [(1, "the x1 x2 the x1 x2 x3"), (2, "x1 the the the x4 x5"), (3, "x4 x5 x5 x5 the"), (4, "x6"), (5, "the x7 the x1"), (None, "x2 x3 X2 x3")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    for held in (0, 1, 3, 100):
        check(language_model.score_texts(documents, vocabulary=held).collect(), plain(rows, 500_000))


def test_scores_do_not_depend_on_the_words_held(spark):
    folder = data_dir("sf0.001")
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    check(language_model.score_texts(documents, vocabulary=1000).collect(), plain([tuple(r) for r in documents.collect()], 500_000))
