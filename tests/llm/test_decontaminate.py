"""Benchmark decontamination against a plain search over word lists."""

import hashlib
import re

from tests.oracle import data_dir

from ledgerline.llm import decontaminate

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def brute_force(documents, items, window=10):
    wanted = {}
    for item_id, text in items:
        w = words(text)
        for i in range(max(1, len(w) - window + 1) if w else 0):
            wanted.setdefault(tuple(w[i:i + window]), set()).add(item_id)
    sizes = {len(k) for k in wanted}
    for doc_id, text in documents:
        w, hit, found = words(text), set(), set()
        for n in sizes:
            for i in range(len(w) - n + 1):
                if ids := wanted.get(tuple(w[i:i + n])):
                    hit.update(range(i, i + n))
                    found |= ids
        ids = sorted(str(x) for x in found if x is not None)
        yield (doc_id, len(w), len(hit), len(ids), hashlib.sha256(",".join(ids).encode()).hexdigest(), bool(hit))


def test_whole_tables_match_plain_search(spark):
    for name in ("odd", "sf0.01"):
        folder = data_dir(name)
        got = sorted(tuple(r)[:6] for r in decontaminate.benchmark_overlap(spark, folder).collect())
        documents = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
        items = [tuple(r) for r in spark.read.parquet(f"{folder}/benchmark.parquet").select("item_id", "text").collect()]
        assert got == sorted(brute_force(documents, items))
        assert any(r[5] for r in got)


def test_odd_rows_blocks_and_spans(spark):
    long_item = "One two three four five six seven eight nine ten eleven"
    documents = spark.createDataFrame([
        (1, "Été: ONE, two three-four five six seven eight nine ten! End", "x"), (1, "short ITEM here", "x"),
        (2, None, None), (3, "", "x"), (4, "one two three four five six seven eight nine", "x"), (5, "shortitem", "x"),
        (6, "ten " * 50_000 + long_item, "x")], "doc_id long, text string, items string")
    items = spark.createDataFrame([(7, long_item), (8, "Short item"), (8, "short item"), (9, None), (10, "--"), (None, "here")],
                                  "item_id long, text string")
    for block_bytes in (1_000_000, 20):
        rows = decontaminate.find_benchmark_words(documents, items, block_bytes=block_bytes).collect()
        got = [(r["doc_id"], r["benchmark_hits"]["n_words"], len(r["benchmark_hits"]["hit_words"]), r["benchmark_hits"]["items"]) for r in rows]
        assert got == [(1, 12, 10, ["7"]), (1, 3, 3, ["8"]), (2, 0, 0, []), (3, 0, 0, []), (4, 9, 0, []), (5, 1, 0, []), (6, 50_011, 11, ["7"])]
        text, spans = rows[0]["text"], rows[0]["benchmark_hits"]["spans"]
        assert [text[a:b] for a, b in spans] == ["ONE, two three-four five six seven eight nine ten"]
    assert decontaminate.find_benchmark_words(documents, items.limit(0)).filter("size(benchmark_hits.items) > 0").count() == 0
    assert [r["doc_id"] for r in decontaminate.remove_contaminated(documents, items).collect()] == [2, 3, 4, 5]
