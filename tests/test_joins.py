import random

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import joins


def skewed(spark):
    rng = random.Random(11)
    left = [(rng.choice(["hot"] * 6 + ["a", "b", "c", None]), i) for i in range(2000)]
    right = [("hot", "h1"), ("a", "a1"), ("a", "a2"), ("z", "z1")] + [("wide", f"w{i}") for i in range(300)]
    left += [("wide", i) for i in range(5)]
    return (spark.createDataFrame(left, "k string, v int"), spark.createDataFrame(right, "rk string, w string"))


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_equals_plain_join(spark, how):
    left, right = skewed(spark)
    plain = left.join(right, left.k == right.rk, how)
    salted = joins.balanced_join(left, right, ["k"], ["rk"], how, broadcast_rows=0, hot_rows=100)
    assert sorted(map(tuple, salted.collect()), key=repr) == sorted(map(tuple, plain.collect()), key=repr)


def test_broadcast_path_equals_plain_join(spark):
    left, right = skewed(spark)
    plain = left.join(right, left.k == right.rk, "left")
    small = joins.balanced_join(left, right, ["k"], ["rk"], "left", broadcast_rows=10_000)
    assert sorted(map(tuple, small.collect()), key=repr) == sorted(map(tuple, plain.collect()), key=repr)
    assert "BroadcastHashJoin" in small._jdf.queryExecution().executedPlan().toString()


def test_null_keys_are_scattered_and_kept(spark):
    # A third of the left rows have no key; they must come back unmatched and
    # must not all sit in one shuffle partition.
    rows = [(None, i) for i in range(3000)] + [(f"k{i % 50}", i) for i in range(6000)]
    left = spark.createDataFrame(rows, "k string, v int")
    right = spark.createDataFrame([(f"k{i}", i) for i in range(50)], "rk string, w int")
    joined = joins.balanced_join(left, right, ["k"], ["rk"], "left", broadcast_rows=0, hot_rows=10**6)
    assert joined.count() == 9000
    assert joined.where("k IS NULL AND w IS NULL").count() == 3000
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        per_partition = joined.where("k IS NULL").groupBy(F.spark_partition_id().alias("p")).count().collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(per_partition) > 1
