"""Batches of customers and lines added to a stored fact."""

import datetime as dt

import pytest

from ledgerline.plans import incremental
from ledgerline.sources import tables

LINES = "sls_ord_num string, sls_cust_id long, sls_order_dt date"


def test_keys_stay_and_early_lines_get_theirs(spark, scratch):
    day, root = dt.date(2014, 1, 1), f"{scratch}/fact"

    def load(batch, ids, lines):
        incremental.load_batch(spark, root, batch, spark.createDataFrame([(i,) for i in ids], "cst_id long"),
                               spark.createDataFrame([(order, customer, day) for order, customer in lines], LINES))

    def stored():
        return sorted(((r["sls_ord_num"], r["sls_cust_id"], r["customer_key"]) for r in incremental.stored_fact(spark, root).collect()), key=str)

    with pytest.raises(tables.TableMissing):
        incremental.stored_fact(spark, root)
    load("one", [30, 10, 10, None], [("a", 10), ("a", 10), ("b", 20), ("c", None), ("d", 99)])
    assert stored() == [("a", 10, 1), ("a", 10, 1), ("b", 20, None), ("c", None, None), ("d", 99, None)]
    after = [("a", 10, 1), ("a", 10, 1), ("b", 20, 4), ("c", None, None), ("d", 99, None), ("e", 30, 2), ("e", 5, 3)]
    for _ in range(2):
        load("two", [20, 10, 5], [("e", 30), ("e", 5)])
        assert stored() == after
    load("three", [99], [])
    assert stored() == [(o, c, 5 if c == 99 else k) for o, c, k in after]
    assert {r["id"]: r["customer_key"] for r in incremental.customer_keys(spark, root).collect()} == {10: 1, 30: 2, 5: 3, 20: 4, 99: 5}


def test_a_stopped_load_changes_nothing(spark, scratch, monkeypatch):
    root, customers = f"{scratch}/fact", spark.createDataFrame([(1,)], "cst_id long")
    lines = spark.createDataFrame([("a", 1, None)], LINES)
    incremental.load_batch(spark, root, "one", customers, lines)

    def stop(*_):
        raise RuntimeError("stopped")
    monkeypatch.setattr(incremental.joins, "balanced_join", stop)
    with pytest.raises(RuntimeError):
        incremental.load_batch(spark, root, "two", customers, lines)
    monkeypatch.undo()
    assert incremental.stored_fact(spark, root).count() == 1
    incremental.load_batch(spark, root, "two", customers, lines)
    assert [r["customer_key"] for r in incremental.stored_fact(spark, root).collect()] == [1, 1]
