"""Row-level cleansing operators.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark
expressions only: no Python runs per row, nothing shuffles, and Catalyst is
free to fuse them into one generated stage and push filters to the scan.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, functions as F

from ledgerline.functions import codes, dates, text


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Discard rows whose business key has a NULL part."""
    cond = None
    for key in keys:
        part = F.col(key).isNotNull()
        cond = part if cond is None else cond & part
    return df.where(cond)


def trim_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Strip leading and trailing spaces (U+0020 only) from text columns."""
    return df.withColumns({c: text.trim_spaces(c) for c in cols})


def decode_codes(df: DataFrame, col: str, mapping: Mapping[str, str],
                 default: str = codes.MISSING, out: str | None = None) -> DataFrame:
    """Trim and upper-case a code, then look up its label."""
    key = F.upper(text.trim_spaces(col))
    return df.withColumn(out or col, codes.lookup(key, mapping, default))


def decode_flag(df: DataFrame, col: str, mapping: Mapping[str, str],
                default: str = codes.UNKNOWN, out: str | None = None) -> DataFrame:
    """Look up a flag by exact match, with no trimming or case folding."""
    return df.withColumn(out or col, codes.lookup(F.col(col), mapping, default))


def standardize_name_expr(c: Column | str, aliases: Mapping[str, str],
                          missing: str = codes.MISSING) -> Column:
    """Expand a code to its full name, or title-case any other value."""
    value = text.trim_spaces(c)
    expr = F.when(value.isNull() | (value == ""), F.lit(missing))
    for code, name in aliases.items():
        expr = expr.when(value == code, F.lit(name))
    return expr.otherwise(text.title_case(value))


def standardize_names(df: DataFrame, col: str, aliases: Mapping[str, str],
                      missing: str = codes.MISSING, out: str | None = None) -> DataFrame:
    """Standardise a name column: aliases expanded, blanks missing, others title-cased."""
    return df.withColumn(out or col, standardize_name_expr(col, aliases, missing))


def split_composite_key(df: DataFrame, col: str, head_len: int, head_col: str,
                        tail_col: str, head_sep: tuple[str, str] = ("-", "_")) -> DataFrame:
    """Split a key into its first ``head_len`` characters and what follows the
    separator after them; ``head_sep`` rewrites separators inside the head."""
    key = F.col(col)
    head = F.replace(F.substring(key, 1, head_len), F.lit(head_sep[0]), F.lit(head_sep[1]))
    tail = F.substring(key, head_len + 2, 2_147_483_647)
    return df.withColumns({head_col: head, tail_col: tail})


def strip_key_prefix_expr(c: Column | str, prefix: str) -> Column:
    c = text.col_of(c)
    return F.when(c.startswith(prefix), F.substring(c, len(prefix) + 1, 2_147_483_647)).otherwise(c)


def strip_key_prefix(df: DataFrame, col: str, prefix: str, out: str | None = None) -> DataFrame:
    """Remove one leading, case-sensitive ``prefix``."""
    return df.withColumn(out or col, strip_key_prefix_expr(col, prefix))


def strip_key_separator(df: DataFrame, col: str, sep: str, out: str | None = None) -> DataFrame:
    """Remove every occurrence of ``sep``."""
    return df.withColumn(out or col, F.replace(F.col(col), F.lit(sep), F.lit("")))


def fill_missing(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Replace NULL with a fixed value, column by column."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in values.items()})


def null_tokens(df: DataFrame, cols: Iterable[str],
                tokens: tuple[str, ...] = text.NULL_TOKENS) -> DataFrame:
    """Strip whitespace and turn blank and placeholder texts into NULL."""
    return df.withColumns({c: text.clean_text(c, tokens) for c in cols})


def parse_compact_dates(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Read cleaned yyyyMMdd texts as dates."""
    return df.withColumns({c: dates.compact_date(text.clean_text(c)) for c in cols})


def parse_day_first_dates(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Read cleaned d/M/yyyy texts as dates."""
    return df.withColumns({c: dates.day_first_date(text.clean_text(c)) for c in cols})


def parse_mixed_dates(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Read each text as compact or ISO by its exact, untrimmed shape."""
    return df.withColumns({c: dates.mixed_date(c) for c in cols})


def null_future_dates_expr(c: Column | str, as_of: _dt.date) -> Column:
    c = text.col_of(c)
    return F.when(c <= F.lit(as_of), c)


def null_future_dates(df: DataFrame, col: str, as_of: _dt.date, out: str | None = None) -> DataFrame:
    """Blank dates after ``as_of``; there is no lower bound."""
    return df.withColumn(out or col, null_future_dates_expr(col, as_of))


def repaired_amount(amount: Column | str, qty: Column | str, price: Column | str) -> Column:
    """Amount rebuilt as quantity times absolute price when it is missing, not
    positive or inconsistent; an unknown comparison keeps the amount."""
    amount, qty, price = (text.col_of(c) for c in (amount, qty, price))
    expected = qty * F.abs(price)
    return F.when(amount.isNull() | (amount <= 0) | (amount != expected), expected).otherwise(amount)


def truncating_div(a: Column, b: Column) -> Column:
    """Integer division truncated toward zero; NULL when ``b`` is 0 or NULL."""
    return F.when(b != 0, ((a - a % b) / b).cast("int"))


def repaired_price(amount: Column | str, qty: Column | str, price: Column | str) -> Column:
    """Price rebuilt from the raw amount when missing or not positive; the
    division truncates toward zero and a zero quantity gives NULL."""
    amount, qty, price = (text.col_of(c) for c in (amount, qty, price))
    return F.when(price.isNull() | (price <= 0), truncating_div(amount, qty)).otherwise(price)


def repair_amount(df: DataFrame, amount: str, qty: str, price: str, out: str | None = None) -> DataFrame:
    """Rebuild the line amount from raw quantity and price."""
    return df.withColumn(out or amount, repaired_amount(amount, qty, price))


def repair_price(df: DataFrame, amount: str, qty: str, price: str, out: str | None = None) -> DataFrame:
    """Rebuild the unit price from the raw amount and quantity."""
    return df.withColumn(out or price, repaired_price(amount, qty, price))


def repair_measures(df: DataFrame, amount: str, qty: str, price: str) -> DataFrame:
    """Repair amount and price together; both repairs read the raw values,
    so they are computed in one projection rather than chained."""
    return df.withColumns({amount: repaired_amount(amount, qty, price),
                           price: repaired_price(amount, qty, price)})


def current_rows(df: DataFrame, end_col: str) -> DataFrame:
    """Keep open-ended versions only."""
    return df.where(F.col(end_col).isNull())


def prefer_master_expr(master: Column | str, fallback: Column | str,
                       missing: str = codes.MISSING) -> Column:
    master, fallback = text.col_of(master), text.col_of(fallback)
    return F.coalesce(F.nullif(master, F.lit(missing)), fallback, F.lit(missing))


def prefer_master(df: DataFrame, master: str, fallback: str, missing: str = codes.MISSING,
                  out: str | None = None) -> DataFrame:
    """Take the master value unless it is missing, then the fallback, then ``missing``."""
    return df.withColumn(out or master, prefer_master_expr(master, fallback, missing))


def conform_columns(df: DataFrame, spec: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Select, order, rename and cast to a target schema of (target, source, type)."""
    return df.select([F.col(src).cast(dtype).alias(target) for target, src, dtype in spec])


def stamp_load_time(df: DataFrame, loaded_at: _dt.datetime, col: str = "dwh_create_date") -> DataFrame:
    """Add the run's load timestamp, without time zone, to every row."""
    return df.withColumn(col, F.lit(loaded_at.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz"))
