"""Predictions and recommendations are judged by the sales that came after them."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

import oracle
from ledgerline.plans import profiles

SALES = "sls_cust_id long, sls_ord_num string, sls_prd_key string, sls_order_dt date"


def test_profile_of_empty_and_null_columns(spark):
    table = spark.createDataFrame([(None, 10, "b"), (None, 9, " \t"), (None, 9, "b "), (None, 10, "b")], "a string, n long, t string")
    got = {r["column_name"]: r.asDict() for r in profiles.column_profile(table).collect()}
    assert got["a"] == {"column_name": "a", "rows": 4, "nulls": 4, "blanks": 0, "distinct_values": 0, "min_value": None, "max_value": None,
                        "max_length": None, "top_value": None, "top_rows": 0}
    assert (got["n"]["min_value"], got["n"]["max_value"], got["n"]["top_value"], got["n"]["top_rows"], got["n"]["max_length"]) == ("9", "10", "9", 2, None)
    assert (got["t"]["blanks"], got["t"]["top_value"], got["t"]["max_length"], got["t"]["distinct_values"]) == (1, "b", 2, 3)
    assert [r["rows"] for r in profiles.column_profile(table.where(F.lit(False))).collect()] == [0, 0, 0]
