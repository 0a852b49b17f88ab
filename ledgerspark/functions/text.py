"""Text expressions: Unicode-aware trimming, keyword tests, missing-value tokens."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerspark.config import NULL_TOKENS

# Characters treated as white space when trimming: ASCII white space (tab,
# line feed, vertical tab, form feed, carriage return, space), the information
# separators 0x1C-0x1F, and the Unicode space characters.
WHITE_SPACE = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
               "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
               "\u2028\u2029\u202f\u205f\u3000")
_WS = r"[\s\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing white space, Unicode included; null stays null."""
    return F.btrim(col, F.lit(WHITE_SPACE))


def collapse_ws(col: Column) -> Column:
    """Trim and collapse every inner run of white space to one space."""
    return F.regexp_replace(strip_ws(col), rf"{_WS}+", " ")


def contains_any(col: Column, keywords: Iterable[str]) -> Column:
    """True when ``col`` lowercased contains any keyword (lowercased) as a literal substring.

    Null never matches and no keywords match nothing; the result is never null.
    """
    words = [k.lower() for k in keywords if k]
    if not words:
        return F.lit(False)
    low = F.lower(col)
    test = None
    for w in words:
        t = low.contains(F.lit(w))
        test = t if test is None else (test | t)
    return F.coalesce(test, F.lit(False))


def any_column_contains(columns: Iterable[Column], keywords: Iterable[str]) -> Column:
    """True when any of ``columns`` contains any keyword (see :func:`contains_any`)."""
    kws = list(keywords)
    test = None
    for c in columns:
        t = contains_any(c, kws)
        test = t if test is None else (test | t)
    return F.lit(False) if test is None else test


def null_if_missing(col: Column, tokens: Iterable[str] = NULL_TOKENS) -> Column:
    """Null for an empty cell or a cell exactly equal to a missing-value token."""
    return F.when((col == F.lit("")) | col.isin(list(tokens)), F.lit(None).cast("string")).otherwise(col)
