"""Column expressions for cleaning text."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Whitespace removed by strip_whitespace: space, tab, newline, carriage
# return, form feed and vertical tab.
WHITESPACE = " \t\n\r\f\x0b"

# Placeholders that mean "no value" in hand-made extracts, compared in lower case.
NULL_TOKENS = ("", "null", "nan", "na")

# One word or one run of separators: title case starts a word after any
# character that is not a letter or a digit.
_WORD_OR_GAP = r"[\p{L}\p{N}]+|[^\p{L}\p{N}]+"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing U+0020 only; tabs and other spaces stay."""
    return F.trim(col_of(c))


def strip_whitespace(c: Column | str) -> Column:
    """Remove all leading and trailing whitespace, tabs and newlines included."""
    return F.btrim(col_of(c), F.lit(WHITESPACE))


def null_if_token(c: Column | str, tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    """NULL when the text, lower-cased, is one of ``tokens``; else the text."""
    c = col_of(c)
    return F.when(~F.lower(c).isin(*tokens), c)


def clean_text(c: Column | str, tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    """Strip whitespace, then turn blank and placeholder texts into NULL."""
    return null_if_token(strip_whitespace(c), tokens)


def title_case(c: Column | str) -> Column:
    """Lower-case the text and capitalise the first letter of every word.

    A word starts after any character that is not a letter or digit, so
    ``guinea-bissau`` gives ``Guinea-Bissau`` and ``d'ivoire`` ``D'Ivoire``.
    Spark's own ``initcap`` only splits on spaces, so the text is cut into
    word and separator runs first.
    """
    runs = F.regexp_extract_all(F.lower(col_of(c)), F.lit(_WORD_OR_GAP), F.lit(0))
    return F.array_join(F.transform(runs, lambda run: F.initcap(run)), "")


def has_outer_spaces(c: Column | str) -> Column:
    """True when the text has leading or trailing U+0020 (NULL for NULL)."""
    c = col_of(c)
    return c != F.trim(c)
