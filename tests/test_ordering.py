import datetime as dt
import random

from pyspark.sql import Window, functions as F

from ledgerline.operators import ordering


def test_keep_latest_prefers_undated_row(spark):
    df = spark.createDataFrame([(1, dt.date(2024, 1, 1), "a"), (1, dt.date(2024, 2, 1), "b"), (1, None, "c"),
                                (2, dt.date(2020, 1, 1), "d")], "k int, d date, v string")
    out = ordering.keep_latest(df, ["k"], [F.col("d").desc_nulls_first(), F.col("v").asc()])
    assert sorted(tuple(r) for r in out.collect()) == [(1, None, "c"), (2, dt.date(2020, 1, 1), "d")]


def validity(spark, rows, hot_rows=None):
    df = spark.createDataFrame(rows, "id int, k string, start date")
    out = ordering.derive_validity(df, ["k"], "start", ["id"], "valid_to", hot_rows=hot_rows)
    return sorted((r["id"], r["valid_to"]) for r in out.collect())


def test_derive_validity_cases(spark):
    d = dt.date
    rows = [(1, "A", d(2011, 7, 1)), (2, "A", d(2012, 7, 1)),            # ends day before next start
            (3, "B", d(2011, 7, 1)), (4, "B", d(2011, 7, 1)),            # tied starts
            (5, "C", d(2011, 7, 1)), (6, "C", None),                     # NULL start sorts last
            (7, None, d(2011, 1, 1)), (8, None, d(2011, 3, 1))]          # NULL keys form a group
    want = [(1, d(2012, 6, 30)), (2, None), (3, d(2011, 6, 30)), (4, None), (5, None), (6, None),
            (7, d(2011, 2, 28)), (8, None)]
    assert validity(spark, rows) == want
    # Keys with more than two rows take the globally numbered path; same answer.
    assert validity(spark, rows, hot_rows=1) == want


def test_ordinal_is_dense_under_any_partitioning(spark):
    rng = random.Random(7)
    rows = [(rng.randint(-10**12, 10**12), rng.choice(["x", "y", None])) for _ in range(3000)]
    rows += [(5, "x")] * 500   # a heavily repeated value
    df = spark.createDataFrame(rows, "a long, b string")
    for parts in (1, 3, 17):
        numbered = ordering.with_ordinal(df.repartition(parts), "n", [F.col("a").asc(), F.col("b").asc_nulls_first()],
                                         partitions=parts)
        got = numbered.orderBy("n").collect()
        assert [r["n"] for r in got] == list(range(1, len(rows) + 1))
        assert [(r["a"], r["b"]) for r in got] == sorted(rows, key=lambda t: (t[0], (t[1] is not None, t[1] or "")))


def test_dense_rank_within_hot_groups_matches_window(spark):
    rng = random.Random(3)
    rows = [(rng.choice(["a", "b", None]), rng.choice([None, 1, 2, 3, 5, 8, 13])) for _ in range(400)]
    df = spark.createDataFrame(rows, "g string, v long")
    want = df.withColumn("r", F.dense_rank().over(Window.partitionBy("g").orderBy(F.col("v").desc_nulls_last())))
    got = ordering.dense_rank_within(df, ["g"], "v", "r", hot_rows=50)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


def test_ordinal_spreads_exact_copies(spark):
    # A third of the rows are one repeated row; they must not all land in one partition.
    rows = [(1, "same")] * 3000 + [(i, f"v{i}") for i in range(6000)]
    df = spark.createDataFrame(rows, "a long, b string")
    numbered = ordering.with_ordinal(df, "n", [F.col("a").asc(), F.col("b").asc()], partitions=6)
    assert sorted(r["n"] for r in numbered.collect()) == list(range(1, 9001))
    sizes = numbered.groupBy(F.spark_partition_id().alias("p")).count().collect()
    assert max(r["count"] for r in sizes) < 3000
