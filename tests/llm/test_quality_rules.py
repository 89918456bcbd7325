"""Quality rules against a plain count over word and line lists."""

import re
from collections import Counter

import pytest

from tests.oracle import data_dir

from ledgerline.llm import quality_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain(text):
    text = text or ""
    words = WORD.findall(text)
    triples = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(triples)
    hit = {i + k for i, t in enumerate(triples) if often[t] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    failed = len(words) < 50 or 100 * len(hit) > 50 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(hit), failed)


def test_measures_of_whole_tables(spark):
    for name in ("odd", "sf0.01"):
        rows = spark.read.parquet(f"{data_dir(name)}/documents.parquet").select("doc_id", "text").collect()
        got = quality_rules.document_quality(spark, data_dir(name)).collect()
        assert sorted(tuple(r)[:7] for r in got) == sorted((doc_id, *plain(text)) for doc_id, text in rows)
        assert not any(r["kept"] and r["base_failed"] for r in got)


def test_boilerplate_depletes_documents(spark):
    # Invented lines: 30 documents of one host consist of the same notice and one word of their own.
    notice = "\n".join(f"notice {i} " + " ".join(f"w{i}x{k}" for k in range(9)) for i in range(6))
    own = " ".join(f"own{k}" for k in range(60))
    rows = [(i, f"{notice}\nword{i}", "a", 0) for i in range(30)] + [(40, f"{notice.upper()} \n{own}", "a", 0), (41, f"{notice}\nalone", "b", 0)]
    rows += [(50, own, None, 0)] * 30 + [(60, None, "a", 0), (61, "", None, 0), (62, "\n \n", "a", 0)]
    documents = spark.createDataFrame(rows, "id long, text string, source string, line long")
    got = quality_rules.judge(documents).collect()
    assert len(got) == len(rows)
    kept = Counter(r["id"] for r in got if r["kept"])
    assert kept == {40: 1, 41: 1, 50: 30}
    assert {r["n_boilerplate_words"] for r in got if r["id"] == 40} == {66}
    assert quality_rules.judge(documents.limit(0)).count() == 0


def test_boilerplate_lines_are_cut_out_of_texts(spark):
    # Invented pages of one host with a shared notice above, between and below their own lines.
    rows = [(i, f"All rights  RESERVED\n\nown line {i}\nall rights reserved\n  more {i}\nSee also", "a") for i in range(25)]
    rows += [(30, "All rights reserved\nother host", "b"), (31, None, "a"), (32, "", "a"), (33, "See also", "a")]
    documents = spark.createDataFrame(rows, "id long, text string, source string")
    got = quality_rules.drop_boilerplate(documents)
    assert got.columns == documents.columns
    texts = {r["id"]: r["text"] for r in got.collect()}
    assert texts == {i: f"\nown line {i}\n  more {i}\n" for i in range(25)} | {30: rows[25][1], 31: None, 32: "", 33: ""}
    left = {r["id"]: r["n_words"] - r["n_boilerplate_words"] for r in quality_rules.judge(documents).collect()}
    assert left == {i: len(WORD.findall(t or "")) for i, t in texts.items()}


def test_lines_of_verbatim_copies_count_for_each_document(spark):
    # Invented pages: one text stands in 21 documents of host a and in 20 of host b.
    page = " ".join(f"w{k}" for k in range(60))
    rows = [(i, page, "a") for i in range(21)] + [(100 + i, page, "b") for i in range(20)] + [(100, page, "b")] * 5
    got = quality_rules.judge(spark.createDataFrame(rows, "id long, text string, source string")).collect()
    assert {(r["source"], r["n_boilerplate_words"], r["kept"]) for r in got} == {("a", 60, False), ("b", 0, True)}


def test_columns_with_the_same_names_and_maps(spark):
    documents = spark.createDataFrame([("a b c", "x", {"k": 1})], "text string, source string, extra map<string,int>")
    assert [r["extra"] for r in quality_rules.judge(documents).collect()] == [{"k": 1}]
    for name in ("kept", "n_boilerplate_words"):
        with pytest.raises(ValueError, match=name):
            quality_rules.judge(documents.withColumn(name, documents["source"]))
