import datetime as dt

from pyspark.sql import functions as F

from ledgerline.functions import codes, dates, text
from ledgerline.operators import cleanse


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_trim_spaces_keeps_tabs(spark):
    assert one_col(spark, [" a\t ", "\ta ", "   ", None], text.trim_spaces) == ["a\t", "\ta", "", None]


def test_strip_whitespace_and_tokens(spark):
    got = one_col(spark, [" NaN ", "NULL", "na", "", "\t20120105\n", "0", None], text.clean_text)
    assert got == [None, None, None, None, "20120105", "0", None]


def test_title_case_splits_on_non_alphanumerics(spark):
    got = one_col(spark, ["guinea-bissau", "côte d'ivoire", "FRANCE", "de", "neth.", "", None], text.title_case)
    assert got == ["Guinea-Bissau", "Côte D'Ivoire", "France", "De", "Neth.", "", None]


def test_compact_dates(spark):
    got = one_col(spark, ["20130105", "0", "32154", "20130230", "201301050", "2013-01-05", "20130105\n", None],
                  dates.compact_date)
    assert got == [dt.date(2013, 1, 5), None, None, None, None, None, None, None]


def test_day_first_dates(spark):
    got = one_col(spark, ["6/1/2025", "06/01/2025", "006/1/2025", "6-1-2025", "31/2/2012", "13/13/2013",
                          "1/1/25", None], dates.day_first_date)
    assert got == [dt.date(2025, 1, 6)] * 3 + [None] * 5


def test_mixed_dates_need_exact_shape(spark):
    got = one_col(spark, ["20130105", "2013-01-05", "2013-1-5", " 20130105", "2013-01-05\n"], dates.mixed_date)
    assert got == [dt.date(2013, 1, 5), dt.date(2013, 1, 5), None, None, None]


def test_decode_codes(spark):
    df = spark.createDataFrame([(" s",), ("m ",), ("Single",), (None,), ("X",)], "c string")
    out = cleanse.decode_codes(df, "c", codes.MARITAL_STATUS)
    assert [r[0] for r in out.collect()] == ["Single", "Married", "n/a", "n/a", "n/a"]


def test_decode_flag_is_exact(spark):
    df = spark.createDataFrame([("Y",), ("y",), ("Y ",), ("Yes",), ("N",), (None,)], "c string")
    out = cleanse.decode_flag(df, "c", codes.MAINTENANCE_FLAG)
    assert [r[0] for r in out.collect()] == ["Yes", "Unknown", "Unknown", "Unknown", "No", "Unknown"]


def test_standardize_names(spark):
    df = spark.createDataFrame([(" USA ",), ("de",), (" ",), ("guinea-bissau",), ("DE",), (None,)], "c string")
    out = cleanse.standardize_names(df, "c", codes.COUNTRY_ALIASES)
    assert [r[0] for r in out.collect()] == ["United States", "De", "n/a", "Guinea-Bissau", "Germany", "n/a"]


def test_split_composite_key(spark):
    df = spark.createDataFrame([("AB-CD-EF-1",), ("AB",), (None,)], "k string")
    out = cleanse.split_composite_key(df, "k", 5, "cat", "rest").select("cat", "rest")
    assert [tuple(r) for r in out.collect()] == [("AB_CD", "EF-1"), ("AB", ""), (None, None)]


def test_strip_key_prefix_once_and_case_sensitive(spark):
    df = spark.createDataFrame([("NASX1",), ("NASNASX1",), ("nasX1",), (None,)], "k string")
    out = cleanse.strip_key_prefix(df, "k", "NAS")
    assert [r[0] for r in out.collect()] == ["X1", "NASX1", "nasX1", None]


def test_null_future_dates_keeps_as_of(spark):
    as_of = dt.date(2025, 1, 1)
    df = spark.createDataFrame([(as_of,), (dt.date(2025, 1, 2),), (dt.date(1916, 2, 10),)], "d date")
    out = cleanse.null_future_dates(df, "d", as_of)
    assert [r[0] for r in out.collect()] == [as_of, None, dt.date(1916, 2, 10)]


def test_prefer_master(spark):
    df = spark.createDataFrame([("Male", "Female"), ("n/a", "Female"), ("n/a", None)], "m string, f string")
    out = cleanse.prefer_master(df, "m", "f")
    assert [r[0] for r in out.collect()] == ["Male", "Female", "n/a"]


def test_order_dates_are_read_without_a_date_format(spark):
    texts = {"20130105": "2013-01-05", "2013-01-05": "2013-01-05", "\t20130105 ": "2013-01-05", "00010101": "0001-01-01", "20130230": None,
             "2013-02-30": None, "2013-1-005": None, "20130-1-05": None, "2013010 ": None, "+2013105": None, "epoch": None, "null": None, None: None}
    read = spark.createDataFrame([(t,) for t in texts], "t string").select("t", dates.sales_date("t").cast("string").alias("day"))
    assert dict(map(tuple, read.collect())) == texts
    assert "gettimestamp" not in read._jdf.queryExecution().optimizedPlan().toString()
