import pytest

from ledgerline.operators import cleanse

# (sales, quantity, price) in and out, worked out by hand from the repair rules.
CASES = [
    ((50, 2, 25), (50, 2, 25)),
    ((None, 2, 25), (50, 2, 25)),
    ((-50, 2, 25), (50, 2, 25)),
    ((60, 2, 25), (50, 2, 25)),
    ((50, 2, -25), (50, 2, 25)),
    ((60, 2, -25), (50, 2, 30)),
    ((None, 2, -25), (50, 2, None)),
    ((50, 2, 0), (0, 2, 25)),
    ((51, 2, None), (51, 2, 25)),
    ((-51, 2, None), (None, 2, -25)),
    ((50, 0, None), (50, 0, None)),
    ((None, 2, None), (None, 2, None)),
]


def test_repairs_read_raw_values(spark):
    df = spark.createDataFrame([c[0] for c in CASES], "s int, q int, p int")
    out = cleanse.repair_measures(df, "s", "q", "p")
    assert [tuple(r) for r in out.collect()] == [c[1] for c in CASES]


@pytest.mark.parametrize("case", CASES)
def test_single_repairs(spark, case):
    (s, q, p), (s2, _, p2) = case
    df = spark.createDataFrame([(s, q, p)], "s int, q int, p int")
    assert cleanse.repair_amount(df, "s", "q", "p").first()["s"] == s2
    assert cleanse.repair_price(df, "s", "q", "p").first()["p"] == p2
