"""XML text expressions: removal of characters that XML 1.0 does not allow.

Allowed code points are 9, A, D, 20-D7FF, E000-FFFD and 10000-10FFFF (hex).
Numeric character references to anything else, or references that cannot be
read, are deleted; then literal characters outside the allowed set, and every
literal character above FFFF, are deleted.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMERIC_REFERENCE = r"&#(x?[0-9A-Fa-f]+);"
_DISALLOWED_LITERAL = r"[^\x{9}\x{A}\x{D}\x{20}-\x{D7FF}\x{E000}-\x{FFFD}]"


def _allowed(cp: Column) -> Column:
    return (cp.isin(9, 10, 13)
            | cp.between(0x20, 0xD7FF)
            | cp.between(0xE000, 0xFFFD)
            | cp.between(0x10000, 0x10FFFF))


def _reference_allowed(ref: Column) -> Column:
    """True when a ``&#...;`` reference names an allowed code point."""
    body = F.regexp_extract(ref, NUMERIC_REFERENCE, 1)
    is_hex = body.startswith("x")
    hex_digits = F.regexp_replace(body.substr(F.lit(2), F.length(body)), "^0+", "")
    dec_digits = F.regexp_replace(body, "^0+", "")
    hex_cp = F.when(F.length(hex_digits) <= 6, F.conv(F.when(hex_digits == "", "0").otherwise(hex_digits), 16, 10).cast("long"))
    dec_cp = F.when(body.rlike("^[0-9]+$") & (F.length(dec_digits) <= 7),
                    F.when(dec_digits == "", "0").otherwise(dec_digits).cast("long"))
    cp = F.when(is_hex, hex_cp).otherwise(dec_cp)
    return F.coalesce(_allowed(cp), F.lit(False))


def sanitize_xml(text: Column) -> Column:
    """Delete disallowed numeric references in one pass, then disallowed literal characters.

    What stands around a deleted reference is not read again, even if it forms another one.
    """
    refs = F.regexp_extract_all(text, F.lit(NUMERIC_REFERENCE), 0)
    between = F.split(text, NUMERIC_REFERENCE, -1)
    kept = F.zip_with(between, refs, lambda t, ref: F.concat(t, F.when(_reference_allowed(ref), ref).otherwise("")))
    clean = F.when(text.contains("&#"), F.array_join(kept, "")).otherwise(text)  # few texts have any reference
    return F.regexp_replace(clean, _DISALLOWED_LITERAL, "")
