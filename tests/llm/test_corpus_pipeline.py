"""Stages of the corpus pipeline on small tables."""

import corpus_pipeline

from tests.oracle import data_dir


def test_copies_with_two_changed_words_are_dropped(spark):
    # Invented texts: 96 different words, of which the copy changes two.
    words = [f"w{i}" for i in range(96)]
    changed = [f"v{i}" if i in (24, 72) else w for i, w in enumerate(words)]
    rows = [(1, " ".join(words)), (2, " ".join(changed)), (3, "something else")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(r["doc_id"] for r in corpus_pipeline.drop_near_duplicates(spark, documents, "").collect()) == [1, 3]


def test_run_packs_each_kept_document_once(spark):
    folder = data_dir("sf0.001")
    pieces = corpus_pipeline.run(spark, folder)
    rows = pieces.select("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset").collect()
    kept = {r["doc_id"] for r in rows}
    documents = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    assert kept < documents.keys() and len(kept) > len(documents) / 2
    texts = [documents[i] for i in kept]
    assert len(set(texts)) == len(texts)
    for number in kept:
        parts = sorted((r["start"], r["length"], r["doc_tokens"]) for r in rows if r["doc_id"] == number)
        assert [start for start, _, _ in parts] == [sum(x[1] for x in parts[:i]) for i in range(len(parts))]
        assert sum(length for _, length, _ in parts) == parts[0][2]
    places = sorted((r["sequence_id"], r["offset"], r["length"]) for r in rows)
    for before, after in zip(places, places[1:]):
        assert after[1] == (before[1] + before[2] if after[0] == before[0] else 0) and after[1] + after[2] <= 2048
