"""Merges into a stored table: stopped halfway, with another bucket count, and of nothing."""

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import merge
from ledgerline.sources import tables


def upsert(spark, store, rows, **options):
    merge.upsert_latest(spark.createDataFrame(rows, "id long, seen int, name string"), store, ["id"], [F.col("seen").desc()], **options)


def stored(spark, store):
    return sorted(map(tuple, merge.read_latest(spark, store).collect()), key=repr)


def test_merge_stopped_before_its_commit_changes_nothing(spark, scratch, monkeypatch):
    upsert(spark, scratch, [(i, 1, "old") for i in range(50)])
    before = stored(spark, scratch)

    def stop(*args):
        raise RuntimeError("stopped")
    batch = [(7, 2, "new"), (70, 2, "new"), (8, 0, "late")]
    with monkeypatch.context() as patch:
        patch.setattr(merge, "_commit_merge", stop)
        with pytest.raises(RuntimeError):
            upsert(spark, scratch, batch)
    assert stored(spark, scratch) == before and len(before) == 50
    for _ in range(2):  # the replay, and one more
        upsert(spark, scratch, batch)
        assert stored(spark, scratch) == sorted([(i, 1, "old") for i in range(50) if i != 7] + batch[:2], key=repr)


def test_first_merge_fixes_the_bucket_count(spark, scratch):
    upsert(spark, scratch, [(i, 1, "old") for i in range(20)], buckets=4)
    upsert(spark, scratch, [(i, 2, "new") for i in range(20)], buckets=32)
    assert stored(spark, scratch) == sorted([(i, 2, "new") for i in range(20)], key=repr)


def test_empty_batches(spark, scratch):
    with pytest.raises(tables.TableMissing):
        merge.read_latest(spark, scratch)
    upsert(spark, scratch, [])
    assert stored(spark, scratch) == [] and merge.read_latest(spark, scratch).columns == ["id", "seen", "name"]
    upsert(spark, scratch, [(1, 1, None)])
    upsert(spark, scratch, [])
    assert stored(spark, scratch) == [(1, 1, None)]
