"""Number parsing: plain decimal text and accounting-style text, both into DECIMAL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerspark.functions.text import strip_ws

# Optional sign, digits with an optional fraction (or a bare fraction), optional exponent.
PLAIN_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

MONEY = "decimal(18,2)"
MONEY_SCALE = 2
QUANTITY = "decimal(18,4)"
QUANTITY_SCALE = 4
# Wide enough for every value a DECIMAL(18, s) target can hold, with fraction
# digits to spare so that rounding happens once, half up, at the target scale.
_WIDE = "decimal(38,18)"


def _decimal_or_null(text: Column, scale: int) -> Column:
    """Plain-number text to DECIMAL(18, scale), rounded half up; null when not a number or too large."""
    wide = text.try_cast(_WIDE)
    return F.when(text.rlike(PLAIN_NUMBER), F.round(wide, scale).try_cast(f"decimal(18,{scale})"))


def plain_amount(col: Column, scale: int = MONEY_SCALE) -> Column:
    """Text to DECIMAL(18, scale): a plain number after trimming, else 0.

    Thousands separators, parentheses, currency signs, words, blanks, nulls and
    values beyond the type all give 0.
    """
    return F.coalesce(_decimal_or_null(strip_ws(col), scale), F.lit(0).cast(f"decimal(18,{scale})"))


def plain_amount_or_null(col: Column, scale: int = MONEY_SCALE) -> Column:
    """As :func:`plain_amount` but null instead of 0 when the text is not a number."""
    return _decimal_or_null(strip_ws(col), scale)


def accounting_amount(col: Column, scale: int = MONEY_SCALE) -> Column:
    """Accounting text to DECIMAL(18, scale).

    The text is trimmed and every comma removed; ``(x)`` is read as ``-x``.
    What remains must be a plain number, else the value is 0.
    """
    t = F.replace(strip_ws(col), F.lit(","), F.lit(""))
    wrapped = t.startswith("(") & t.endswith(")")
    inner = F.when(wrapped, t.substr(F.lit(2), F.length(t) - 2)).otherwise(t)
    value = _decimal_or_null(strip_ws(inner), scale)
    signed = F.when(wrapped, -value).otherwise(value)
    return F.coalesce(signed, F.lit(0).cast(f"decimal(18,{scale})")).cast(f"decimal(18,{scale})")
