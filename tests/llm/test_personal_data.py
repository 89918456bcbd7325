"""Personal data against plain regular expressions; all identifiers here are made up for the tests."""

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from tests.oracle import data_dir

from ledgerline.llm import personal_data

BASE = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def valid(kind, match):
    digits = [int(c) for c in match if c.isdigit()]
    if kind == "ip":
        return all(int(x) <= 255 for x in match.split("."))
    if kind == "card":
        return 16 <= len(digits) <= 19 and sum(d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(reversed(digits))) % 10 == 0
    return kind != "phone" or 8 <= len(digits) <= 15


def plain(text):
    spans = {k: [m.span() for m in re.finditer(p, text or "") if valid(k, m[0])] for k, p in BASE.items()}
    listed = ",".join(f"{k}:{a}:{b}" for k, s in spans.items() for a, b in s)
    return (*(len(s) for s in spans.values()), hashlib.sha256(listed.encode()).hexdigest())


def test_base_spans_of_whole_tables(spark):
    for name in ("odd", "sf0.01"):
        rows = spark.read.parquet(f"{data_dir(name)}/documents.parquet").select("doc_id", "text").collect()
        got = personal_data.personal_data_spans(spark, data_dir(name)).collect()
        assert sorted(tuple(r)[:6] for r in got) == sorted((i, *plain(text)) for i, text in rows)
        assert sum(r["n_secret"] for r in got) > 0 or name == "odd"


def test_odd_texts(spark):
    texts = ["a@b.c_d@e.f x@y@z.com 😀 q@r.s", "1.2.3.4.5.6.7.8 256.1.1.1 001.02.3.255 9999999999.1.1.1", "4111 1111-1111 1111, 4111111111111112 4111  1111",
             "+1 (2) 3-45.678 9) +12345 +1234567890123456", None, "", "a" * 3_000, "1" * 3_000, "a@b. " * 3_000, "é +49 30 1234567é"]
    documents = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] * 2, "id int, text string")
    got = personal_data.find_personal_data(documents).collect()
    for row in got:
        listed = ",".join(f"{k}:{s['start']}:{s['end']}" for k in personal_data.KINDS for s in row[k])
        assert hashlib.sha256(listed.encode()).hexdigest() == plain(texts[row["id"]])[-1], texts[row["id"]][:50]
    assert len(got) == 2 * len(texts)
    assert personal_data.find_personal_data(documents.limit(0)).count() == 0


def test_contexts_lead_to_unseen_identifiers(spark):
    seeds = [f"text pass={c}1b2c3d4e5f6a7b8 more" for c in "abcdefgh"]
    rows = [(i, t, 1) for i, t in enumerate([*seeds, "here pass=abcdefghijk12 and item ABCDEFGHIJK12, mail a@b.org or 10.0.0.1", None])]
    documents = spark.createDataFrame(rows, "id int, text string, secret int")
    hidden = {r["id"]: r["text"] for r in personal_data.redact(documents).select("id", "text").collect()}
    assert hidden[8] == "here pass=<SECRET> and item ABCDEFGHIJK12, mail <EMAIL> or <IP>"
    assert hidden[0] == "text pass=<SECRET> more" and hidden[9] is None
    assert personal_data.redact(documents).columns == documents.columns
    plan = personal_data.redact(documents.withColumn("n", F.lit(1)))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_columns_with_the_same_names(spark):
    documents = spark.createDataFrame([("write to ann@example.org", "mine", 7)], "text string, _key string, _secrets int")
    assert [tuple(r) for r in personal_data.redact(documents).collect()] == [("write to <EMAIL>", "mine", 7)]
    with pytest.raises(ValueError, match="email"):
        personal_data.find_personal_data(documents.withColumn("email", documents["text"]))
