"""Key suggestions, quarantined rows and the set-up of layers."""

from collections import Counter

import oracle

from ledgerline import session
from ledgerline.plans import checks, jobs, key_repairs, quarantine
from ledgerline.sources import extracts as ex


def test_key_suggestions_by_hand(spark):
    master = spark.createDataFrame([("CX1",), ("CX-2",), ("cx 2",), ("NAS",), ("-",), (None,)], "k string")
    sent = spark.createDataFrame([(k,) for k in ["CX1", "cx1", "cx1", "nas-CX1", "CX2", "CX3", " ", None, "NASNAS", "c\tx\n1"]], "s string")
    got = {tuple(r) for r in key_repairs.repairs(sent, "s", master, "k", "NAS").collect()}
    assert got == {("cx1", "CX1", 1, 2), ("nas-CX1", "CX1", 1, 1), ("CX2", None, 2, 1), ("NASNAS", "NAS", 1, 1), ("c\tx\n1", "CX1", 1, 1)}


def test_every_row_is_clean_or_quarantined(spark):
    source = oracle.data_dir("odd")
    rows = quarantine.quarantine_extracts(spark, source).collect()
    for table in ex.TABLES:
        sent = [tuple(None if v is None else str(v) for v in r) for r in ex.Extracts(spark, source).read(table).collect()]
        assert Counter(tuple(r["record"]) for r in rows if r["table_name"] == table) == Counter(sent)
    found = Counter((r["table_name"], *reason.split(":")) for r in rows for reason in r["reasons"])
    expected = Counter((r["table_name"], r["column_name"], r["reason"]) for r in checks.validate_extracts(spark, source).collect())
    assert found and {k: n for k, n in found.items() if k in expected} == dict(expected)


def test_setup_keeps_loaded_rows_and_adds_missing_tables(spark):
    source = oracle.data_dir("odd")
    got = {(r["layer"], r["table_name"]): (r["columns"], r["rows"]) for r in jobs.layer_setup(spark, source).collect()}
    assert len(got) == 12
    for table in ex.TABLES:
        raw = ex.Extracts(spark, source).read(table)
        assert got["bronze", table] == (raw.columns, raw.count())
        assert got["silver", table][1] == 0 and got["silver", table][0][-1] == "dwh_create_date"


def test_rows_are_not_sorted_for_a_few_folders(spark, scratch):
    spark.sql(f"CREATE TABLE two_kinds (id BIGINT, kind STRING) USING parquet PARTITIONED BY (kind) LOCATION '{scratch}/kinds'")
    try:
        def plan():
            return spark.sql("EXPLAIN INSERT INTO two_kinds SELECT id, CAST(id % 2 AS STRING) FROM range(10)").first()[0]
        assert "Sort [" in plan()
        with session.open_partitions(spark, 2):
            assert "Sort [" not in plan()
        assert "Sort [" in plan()
    finally:
        spark.sql("DROP TABLE two_kinds")
