"""Date parsing of export text, one row at a time, with no format guessing across rows.

Accepted shapes: ``yyyy-mm-dd``, ``yyyy/mm/dd``, ``yyyymmdd``, ``a/b/yyyy``,
``a-b-yyyy`` and ``d-Mon-yyyy``, each optionally followed by a time of day,
which is dropped. Day and month may have one or two digits. Impossible
calendar dates give null.

Month-first and day-first readings differ only in how ``a/b`` is resolved:
month first reads ``a`` as the month unless it exceeds 12; day first reads
``b`` as the month unless it exceeds 12. Trying the preferred strict format
first and the swapped one second gives exactly that rule, because the
preferred reading fails only when its month part exceeds 12 or its day part is
impossible, and then the swapped reading is impossible too unless the month
part exceeded 12.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerspark.functions.text import strip_ws

_TIME_SUFFIX = r"\s+[0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(\s*[AaPp][Mm])?$"
_DMONY = r"^([0-9]{1,2})-([A-Za-z]{3})-([0-9]{4})$"
# English month abbreviations, January to December, three letters each.
_MONTHS = "janfebmaraprmayjunjulaugsepoctnovdec"


def _date_part(text: Column) -> Column:
    return F.regexp_replace(strip_ws(text), _TIME_SUFFIX, "")


def _strict(t: Column, fmt: str, shape: str) -> Column:
    """``t`` parsed with ``fmt`` when it has the digit ``shape``; null otherwise or when impossible."""
    return F.when(t.rlike(shape), F.try_to_date(t, fmt))


def _day_month_name(t: Column) -> Column:
    mon = F.lower(F.regexp_extract(t, _DMONY, 2))
    pos = F.instr(F.lit(_MONTHS), mon)
    month = F.when((pos > 0) & ((pos - 1) % 3 == 0), ((pos - 1) / 3 + 1).cast("int"))
    iso = F.concat_ws("-", F.regexp_extract(t, _DMONY, 3), F.lpad(month.cast("string"), 2, "0"),
                      F.lpad(F.regexp_extract(t, _DMONY, 1), 2, "0"))
    return F.when(t.rlike(_DMONY), F.try_to_date(iso, "yyyy-MM-dd"))


def _parse(text: Column, day_first: bool) -> Column:
    t = _date_part(text)
    ab = [("d/M/yyyy", "M/d/yyyy"), ("d-M-yyyy", "M-d-yyyy")]
    tries = [
        _strict(t, "yyyy-M-d", r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"),
        _strict(t, "yyyy/M/d", r"^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}$"),
        _strict(t, "yyyyMMdd", r"^[0-9]{8}$"),
    ]
    for day_fmt, month_fmt in ab:
        sep = day_fmt[1]
        shape = rf"^[0-9]{{1,2}}{sep}[0-9]{{1,2}}{sep}[0-9]{{4}}$"
        first, second = (day_fmt, month_fmt) if day_first else (month_fmt, day_fmt)
        tries += [_strict(t, first, shape), _strict(t, second, shape)]
    tries.append(_day_month_name(t))
    return F.coalesce(*tries)


def date_month_first(text: Column) -> Column:
    """Parse date text; ``a/b/yyyy`` is month/day unless ``a`` exceeds 12."""
    return _parse(text, day_first=False)


def date_day_first(text: Column) -> Column:
    """Parse date text; ``a/b/yyyy`` is day/month unless ``b`` exceeds 12."""
    return _parse(text, day_first=True)


def voucher_date_iso(text: Column) -> Column:
    """Normalize voucher date text with four fixed formats to ``yyyy-mm-dd`` text.

    Tried in order: ``yyyymmdd``, ``yyyy-mm-dd``, ``dd-mm-yyyy``, ``dd/mm/yyyy``
    (day and month of the last three may have one or two digits); the first
    giving a real date wins. Blank gives ``''``; other text passes through trimmed.
    """
    t = strip_ws(text)
    parsed = F.coalesce(
        _strict(t, "yyyyMMdd", r"^[0-9]{8}$"),
        _strict(t, "yyyy-M-d", r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"),
        _strict(t, "d-M-yyyy", r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$"),
        _strict(t, "d/M/yyyy", r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"),
    )
    return (F.when(t.isNull() | (t == ""), F.lit(""))
            .when(parsed.isNotNull(), F.date_format(parsed, "yyyy-MM-dd"))
            .otherwise(t))
