"""Headed CSV files: exact values, malformed rows, and large files read by several tasks."""

import os

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from ledgerline.sources import csv, extracts as ex

SCHEMA = ex.schema_of("id BIGINT, note STRING, name STRING")


def write(path, text):
    with open(path, "w", encoding="utf-8", newline="") as file:
        file.write(text)
    return path


@pytest.fixture()
def small_blocks(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.mark.parametrize("breaks", [False, True])
def test_one_large_file_is_read_by_several_tasks(spark, scratch, small_blocks, breaks):
    # Invented notes; with breaks they span lines, and one of them several blocks.
    notes = [f'a, "quoted" note {i}' + ("\nsecond line\n\nfourth, line" * (i % 3) if breaks else "") for i in range(500)]
    notes[250] += "\nline, \"with\" quotes" * 200 if breaks else ""
    rows = [(i, note, None if i % 5 else " ä ") for i, note in enumerate(notes)]
    quoted = ['"' + note.replace('"', '""') + '"' for note in notes]
    path = write(os.path.join(scratch, "notes.csv"), "id,note,name\n" + "".join(f"{i},{q},{n or ''}\n" for q, (i, _, n) in zip(quoted, rows)))
    read = csv.read_typed_csv(spark, path, SCHEMA)
    assert sorted(map(tuple, read.collect())) == sorted(rows, key=lambda r: r[0])
    tasks = {r["task"] for r in read.where(F.length("note") < 1000).select(F.spark_partition_id().alias("task")).distinct().collect()}
    assert len(tasks) > 5


def test_carriage_returns_and_empty_fields(spark, scratch):
    path = write(os.path.join(scratch, "a.csv"), 'id,note,name\r\n1,"",x\r\n2,,"in\rside"\r\n3,"last\r\nline",\r\n')
    assert sorted(map(tuple, csv.read_typed_csv(spark, path, SCHEMA).collect())) == [(1, "", "x"), (2, None, "in\rside"), (3, "last\r\nline", None)]


@pytest.mark.parametrize("row", ["1,a,b,c", "1,a", "x,a,b", '1,"a', '1,"a\nb",c,d', 'x,"a\nb",c'])
def test_malformed_rows_fail(spark, scratch, row):
    path = write(os.path.join(scratch, "bad.csv"), f"id,note,name\n0,good,row\n{row}\n")
    with pytest.raises(Py4JJavaError, match="MALFORMED"):
        csv.read_typed_csv(spark, path, SCHEMA).collect()


def test_empty_files(spark, scratch):
    assert csv.read_typed_csv(spark, write(os.path.join(scratch, "head.csv"), "id,note,name\n"), SCHEMA).collect() == []


def test_quotes_are_counted_without_a_pattern(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "quoted")
    rows = [("a", 'say "x"'), ("b", ""), ("c", None)]
    csv.write_csv(spark.createDataFrame(rows, "k string, t string"), path)

    def refused(*_):
        raise AssertionError("a pattern was used")
    monkeypatch.setattr(csv.F, "regexp_replace", refused)
    assert sorted(map(tuple, csv.read_csv_text(spark, path, ["k", "t"]).collect())) == rows
