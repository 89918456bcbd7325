"""The toxicity classifier: accuracy on held-out labels, and odd rows."""

from pyspark.sql import functions as F

from tests.oracle import data_dir

from ledgerline.llm import toxicity


def test_held_out_accuracy(spark):
    folder = data_dir("sf0.1")
    scores = toxicity.toxicity_scores(spark, folder)
    assert scores.count() == spark.read.parquet(f"{folder}/documents.parquet").count()
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", F.col("toxic").alias("label"))
    right, toxic, found, by_language = scores.filter("held_out").join(labels, "doc_id").agg(
        F.avg((F.col("label") == F.col("predicted")).cast("int")), F.sum("label"), F.sum(F.col("label") * F.col("predicted")),
        F.avg((F.col("label") == F.col("toxic").cast("int")).cast("int"))).first()
    assert right > 0.97 and found / toxic > 0.8 and by_language > 0.97


def test_odd_rows(spark):
    # Invented texts: those with the made-up insults "grumblo" and "snorfel" count as toxic.
    names = [f"name{i}" for i in range(60)]
    rows = [(i, f"the {w} of the house was old and {w} liked it", 0, "en") for i, w in enumerate(names)]
    rows += [(i, f"the {w} is a Grumblo and a snorfel, you grumblos, said {w}", 1, "en") for i, w in enumerate(names)]
    rows += [(None, None, None, None), (1, "", None, "xx"), (7, None, 0, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, toxic int, lang string")
    model = toxicity.train(documents)
    scored = toxicity.score(documents, model, keep_text=True).collect()
    assert len(scored) == len(rows) and all(0 <= r["score"] <= 1 for r in scored)
    assert all((r["score"] >= 0.5) == (r["toxic"] == 1) for r in scored if r["toxic"] is not None and r["text"])
    assert len({r["score"] for r in scored if not r["text"]}) == 1
    untrained = toxicity.train(documents.limit(0))
    assert {r["score"] for r in toxicity.score(documents, untrained).collect()} == {0.5}
    long_text = spark.createDataFrame([("some thing " * 300_000 + rows[60][1],), ("some thing " * 300_000,)], "text string")
    high, low = [r["score"] for r in toxicity.score(long_text, model).collect()]
    assert high > 0.5 > low
    assert toxicity.score(documents.limit(0), model).count() == 0


def test_threshold_of_a_language(spark):
    assert abs(toxicity.best_threshold(*map(toxicity.np.array, ([0.9, 0.4, 0.2, 0.1], [1, 1, 0, 0]))) - 0.3) < 1e-9
    model = toxicity.fit([], toxicity.np.zeros(0))
    model.thresholds["de"] = 0.3
    rows = spark.createDataFrame([(0.4, "de"), (0.4, "en"), (0.6, None)], "score double, lang string")
    assert [r[0] for r in rows.select(toxicity.is_toxic(model)).collect()] == [True, False, True]


def test_learns_from_every_labelled_text(spark):
    # Invented texts: the made-up insult "zwurbel" stands only in texts that the start leaves out.
    rows = [(f"the name{i} of the house was old and they liked it", 0) for i in range(400)]
    rows += [(f"the name{i} is a grumblo and they said so", 1) for i in range(100)]
    late = [(f"the name{i} is a zwurbel and they said so " + "and then " * 3_000, 1) for i in range(100)]
    documents = spark.createDataFrame(rows + late, "text string, toxic int")
    assert min(len(text) for text, _ in late) > toxicity.STARTING_BYTES
    model = toxicity.train(documents, language=None)
    new = spark.createDataFrame([("the other is a zwurbel and they said so",), ("the other was old and they liked it",)], "text string")
    high, low = [r["score"] for r in toxicity.score(new, model).collect()]
    assert high > 0.5 > low
