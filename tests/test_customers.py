"""The history of a customer's records, worked out by hand."""

import datetime as dt

from ledgerline.plans import customers
from ledgerline.sources import extracts as ex


def test_versions_of_one_customer(spark):
    def record(status, created, customer=1):
        return (customer, "CX1", " Ann ", "Lee", status, "F", created)
    rows = [record("S", "1/3/2010"), record("s ", "01/05/2011"), record("M", "1/2/2012"), record("M", "1/2/2012"), record("S", None, 2), record("M", "5/5/2012", 2), record("S", "1/1/2010", None)]
    got = sorted(tuple(r)[:1] + tuple(r)[4:] for r in customers.customer_versions(spark.createDataFrame(rows, ex.SCHEMAS[ex.CUSTOMERS])).collect())
    assert got == [(1, "Married", "Female", dt.date(2012, 2, 1), None, True),
                   (1, "Single", "Female", dt.date(2010, 3, 1), dt.date(2012, 1, 31), False),
                   (2, "Married", "Female", dt.date(2012, 5, 5), None, False),
                   (2, "Single", "Female", None, None, True)]
