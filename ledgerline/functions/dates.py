"""Column expressions that read dates written as text.

Each parser checks the exact shape first and returns NULL for any other
text; a shape that names no calendar day (``20130230``) also gives NULL.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import DataType, DateType

from ledgerline.functions.text import clean_text, col_of, strip_whitespace

COMPACT_SHAPE = r"^[0-9]{8}\z"
ISO_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
MIXED_SHAPE = r"^(?:[0-9]{8}|[0-9]{4}-[0-9]{2}-[0-9]{2})\z"
DAY_FIRST_SHAPE = r"^[0-9]+/[0-9]+/[0-9]{4}\z"


def compact_date(c: Column | str) -> Column:
    """Exactly eight ASCII digits read as yyyyMMdd."""
    c = col_of(c)
    return F.when(c.rlike(COMPACT_SHAPE), F.try_to_date(c, "yyyyMMdd"))


def iso_date(c: Column | str) -> Column:
    """Exactly yyyy-MM-dd (four, two and two digits)."""
    c = col_of(c)
    return F.when(c.rlike(ISO_SHAPE), c.try_cast("date"))


def day_first_date(c: Column | str) -> Column:
    """Three slash-separated digit groups read as day/month/year.

    The year has exactly four digits; day and month may carry leading zeros.
    """
    c = col_of(c)
    parts = F.split(c, "/")
    day = parts.getItem(0).try_cast("int")
    month = parts.getItem(1).try_cast("int")
    year = parts.getItem(2).try_cast("int")
    stamp = F.try_make_timestamp_ntz(year, month, day, F.lit(0), F.lit(0), F.lit(0))
    return F.when(c.rlike(DAY_FIRST_SHAPE), stamp.cast("date"))


def mixed_date(c: Column | str) -> Column:
    """Compact or ISO text chosen by its exact shape, with no trimming.

    Compact text gets its dashes first, as a cast reads ISO text several times faster than a date format does.
    """
    c = col_of(c)
    dashed = F.concat(F.substring(c, 1, 4), F.lit("-"), F.substring(c, 5, 2), F.lit("-"), F.substring(c, 7, 2))
    return F.when(c.rlike(MIXED_SHAPE), F.when(F.length(c) == 8, dashed).otherwise(c).try_cast("date"))


def day_first_or_iso_date(c: Column | str) -> Column:
    """Day-first text, or ISO text, read as a date."""
    return F.coalesce(day_first_date(c), iso_date(c))


def sales_date(c: Column | str, dtype: DataType | None = None) -> Column:
    """A sales extract date: text without outer whitespace read as compact or ISO.

    A column that is already a date passes through unchanged.  Most texts are
    dates as they stand, so only the others are stripped and read again.
    """
    c = col_of(c)
    if isinstance(dtype, DateType):
        return c
    return F.coalesce(mixed_date(c), mixed_date(strip_whitespace(c)))


def customer_date(c: Column | str, dtype: DataType | None = None) -> Column:
    """A customer create date: cleaned text read day first, or ISO."""
    if isinstance(dtype, DateType):
        return col_of(c)
    return day_first_or_iso_date(clean_text(c))


def parse_text_dates(df: DataFrame, parsers: dict[str, Callable[[Column], Column]]) -> DataFrame:
    """Replace each text column by ``parser(cleaned text)``; date columns pass.

    The cleaned texts are computed in their own projection first, so every
    parser reads the stripped value instead of stripping it again.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    texts = [c for c in parsers if not isinstance(types[c], DateType)]
    cleaned = df.withColumns({f"_clean_{c}": clean_text(c) for c in texts})
    parsed = cleaned.withColumns({c: parsers[c](F.col(f"_clean_{c}")) for c in texts})
    return parsed.drop(*[f"_clean_{c}" for c in texts])


def month_start(c: Column | str) -> Column:
    """First day of the month of a date."""
    return F.trunc(col_of(c), "month")
