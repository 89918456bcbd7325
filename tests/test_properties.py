"""Property tests on generated rows: exact joins under any skew, gap-free
version ranges, one row per key after keeping the latest."""

import datetime as dt

from hypothesis import HealthCheck, given, settings, strategies as st
from pyspark.sql import functions as F

from ledgerline.operators import joins, ordering

SLOW = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

keys = st.sampled_from(["a", "b", "c", "hot", None])


@SLOW
@given(left=st.lists(st.tuples(keys, st.integers(0, 5)), max_size=60),
       right=st.lists(st.tuples(keys, st.integers(0, 5)), max_size=30),
       hot_rows=st.integers(1, 6), how=st.sampled_from(["left", "inner"]))
def test_balanced_join_is_exact(spark, left, right, hot_rows, how):
    ldf = spark.createDataFrame(left, "k string, v int")
    rdf = spark.createDataFrame(right, "rk string, w int")
    want = ldf.join(rdf, ldf.k == rdf.rk, how).collect()
    got = joins.balanced_join(ldf, rdf, ["k"], ["rk"], how, broadcast_rows=0, hot_rows=hot_rows).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(map(tuple, want), key=repr)


starts = st.one_of(st.none(), st.dates(dt.date(2010, 1, 1), dt.date(2014, 12, 31)))


@SLOW
@given(rows=st.lists(st.tuples(st.sampled_from(["P1", "P2", "p1"]), starts), min_size=1, max_size=25),
       hot_rows=st.sampled_from([1, 3, 1000]))
def test_versions_end_the_day_before_the_next_start(spark, rows, hot_rows):
    data = [(i, k, d) for i, (k, d) in enumerate(rows)]
    df = spark.createDataFrame(data, "id int, k string, start date")
    out = {r["id"]: r["end"] for r in
           ordering.derive_validity(df, ["k"], "start", ["id"], "end", hot_rows=hot_rows).collect()}
    for key in {k for _, k, _ in data}:
        versions = sorted([(d is None, d or dt.date.min, i) for i, k, d in data if k == key])
        for (null_a, start_a, id_a), nxt in zip(versions, versions[1:] + [None]):
            if nxt is None or nxt[0]:
                assert out[id_a] is None
            else:
                assert out[id_a] == nxt[1] - dt.timedelta(days=1)


@SLOW
@given(rows=st.lists(st.tuples(st.integers(0, 4), st.one_of(st.none(), st.integers(0, 3)), st.text("ab", max_size=2)),
                     max_size=40))
def test_keep_latest_leaves_one_row_per_key(spark, rows):
    df = spark.createDataFrame(rows, "k int, d int, v string")
    out = ordering.keep_latest(df, ["k"], [F.col("d").desc_nulls_first(), F.col("v").asc()]).collect()
    assert sorted(r["k"] for r in out) == sorted({k for k, _, _ in rows})
    for r in out:
        group = [(d, v) for k, d, v in rows if k == r["k"]]
        best = min(group, key=lambda t: (t[0] is not None, -(t[0] or 0), t[1]))
        assert (r["d"], r["v"]) == best


cells = st.one_of(st.none(), st.text(alphabet=st.sampled_from(list('ab ,"\n\t\rzé€')), max_size=6))


@SLOW
@given(rows=st.lists(st.tuples(st.one_of(st.none(), st.integers(-5, 5)), cells, cells), max_size=12))
def test_csv_round_trip_is_exact(spark, rows):
    import tempfile

    from ledgerline.sources import csv
    from pyspark.sql.types import LongType, StringType, StructField, StructType
    schema = StructType([StructField("id", LongType()), StructField("a", StringType()), StructField("b", StringType())])
    path = tempfile.mkdtemp(prefix="ledgerline-csv-") + "/t"
    csv.write_csv(spark.createDataFrame(rows, schema), path)
    back = csv.read_typed_csv(spark, path, schema).collect()
    assert sorted(map(tuple, back), key=repr) == sorted(rows, key=repr)
