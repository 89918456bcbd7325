"""The quality classifier: accuracy on held-out labels, and odd rows."""

from pyspark.sql import functions as F

from tests.oracle import data_dir

from ledgerline.llm import quality_classifier


def test_held_out_accuracy(spark):
    folder = data_dir("sf0.01")
    scores = quality_classifier.quality_scores(spark, folder)
    assert scores.count() == spark.read.parquet(f"{folder}/documents.parquet").count()
    judged = scores.filter("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    right, bad, found = judged.agg(F.avg((F.col("quality") == F.col("predicted")).cast("int")), F.sum(1 - F.col("quality")),
                                   F.sum((1 - F.col("quality")) * (1 - F.col("predicted")))).first()
    assert right > 0.95 and found / bad > 0.8


def test_odd_rows(spark):
    # Invented texts: plain sentences are good, shouted ones are bad.
    texts = [(i, f"the {w} of the house is near the {w} and it was old.", 1, None) for i, w in enumerate("abcdefghij" * 6)]
    texts += [(i, f"BUY!! {w.upper()}!! NOW!! FREE!! {w.upper()}!!", 0, None) for i, w in enumerate("abcdefghij" * 6)]
    rows = [*texts, (None, None, None, "x"), (1, "", None, "y"), (7, None, 1, None)]
    documents = spark.createDataFrame(rows, "id long, text string, quality int, data string")
    model = quality_classifier.train(documents)
    scored = quality_classifier.score(documents, model).collect()
    assert len(scored) == len(rows) and all(0 <= r["score"] <= 1 for r in scored)
    assert all((r["score"] >= 0.5) == (r["quality"] == 1) for r in scored if r["quality"] is not None)
    assert len({r["score"] for r in scored if r["quality"] is None}) == 1
    untrained = quality_classifier.train(documents.limit(0))
    assert {r["score"] for r in quality_classifier.score(documents, untrained).collect()} == {0.5}
    long_text = spark.createDataFrame([("the house " * 300_000,)], "text string")
    assert quality_classifier.score(long_text, model).count() == 1
    assert quality_classifier.score(documents.limit(0), model).count() == 0
