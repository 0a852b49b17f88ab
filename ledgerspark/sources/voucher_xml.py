"""Voucher XML fragments to raw lines.

Each ``voucher_xml`` row holds one ``<VOUCHER>`` element as text. A fragment
is cleaned of characters XML 1.0 forbids, parsed on the executors in Arrow
batches by the standard library's XML parser (text patterns cannot tell
entries within entries, comments or CDATA apart), and flattened: one line per ``ALLLEDGERENTRIES.LIST``
found at any depth (in document order), then one per
``ALLINVENTORYENTRIES.LIST``, with the voucher header repeated. A voucher
without entries gives one line with an empty marker. Fragments that are not
well-formed after cleaning give no lines and are reported for quarantine.
"""

from __future__ import annotations

import xml.etree.ElementTree as ET
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.dates import voucher_date_iso
from ledgerspark.functions.numbers import PLAIN_NUMBER, plain_amount_or_null
from ledgerspark.functions.text import strip_ws
from ledgerspark.functions.xml import sanitize_xml

# Header tags of a voucher and the column each fills.
HEADER_FIELDS = {
    "DATE": "date_raw",
    "VOUCHERTYPENAME": "voucher_type",
    "VOUCHERNUMBER": "voucher_no",
    "NARRATION": "narration",
    "PARTYLEDGERNAME": "party",
    "REFERENCE": "reference",
    "PERSISTEDVIEW": "view",
}
LEDGER_ENTRY_TAG = "ALLLEDGERENTRIES.LIST"
INVENTORY_ENTRY_TAG = "ALLINVENTORYENTRIES.LIST"
_ENTRY = pa.struct([("ledger", pa.string()), ("stock_item", pa.string()), ("amount_raw", pa.string())])
_PARSED = pa.schema([("vch_id", pa.int64()), ("file_id", pa.int64()), ("seq", pa.int64()), ("well_formed", pa.bool_()),
                     *[(name, pa.string()) for name in HEADER_FIELDS.values()], ("entries", pa.list_(_ENTRY))])
_PARSED_SQL = ("vch_id long, file_id long, seq long, well_formed boolean, "
               + ", ".join(f"{name} string" for name in HEADER_FIELDS.values())
               + ", entries array<struct<ledger:string,stock_item:string,amount_raw:string>>")

RAW_LINE_COLUMNS = ("file_id", "seq", "vch_id", "entry_no", "date", "voucher_type", "voucher_no",
                    "party", "ledger", "stock_item", "amount", "dr_cr", "narration", "reference", "view")

RAW_LINE_SCHEMA = ", ".join(f"{c} {t}" for c, t in {
    **dict.fromkeys(RAW_LINE_COLUMNS, "string"), "file_id": "long", "seq": "long", "vch_id": "long", "entry_no": "int",
    "amount": "decimal(18,2)"}.items())


def _text(element: ET.Element, tag: str) -> str:
    """Text directly inside the first child ``tag``, up to its own first child; '' when absent."""
    return element.findtext(tag) or ""


def _parse_voucher(fragment: str | None) -> tuple | None:
    """Header texts and entries of a voucher; None when it is not one well-formed VOUCHER element."""
    try:
        voucher = ET.fromstring((fragment or "").strip())
    except ET.ParseError:
        return None
    if voucher.tag != "VOUCHER":
        return None
    found = [{"ledger": _text(e, "LEDGERNAME"), "stock_item": "", "amount_raw": _text(e, "AMOUNT")}
             for e in voucher.iter(LEDGER_ENTRY_TAG)]
    found += [{"ledger": "", "stock_item": _text(e, "STOCKITEMNAME"), "amount_raw": _text(e, "AMOUNT")}
              for e in voucher.iter(INVENTORY_ENTRY_TAG)]
    # A voucher without entries gives one placeholder entry.
    return *(_text(voucher, tag) for tag in HEADER_FIELDS), found or [{"ledger": "", "stock_item": "", "amount_raw": None}]


def _parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    nothing = (None,) * len(HEADER_FIELDS) + ([],)
    for batch in batches:
        found = [_parse_voucher(x.as_py()) for x in batch.column(3)]
        columns = zip(*[(v is not None, *(v or nothing)) for v in found]) if found else [[]] * (len(_PARSED) - 3)
        arrays = [pa.array(c, f.type) for c, f in zip(columns, list(_PARSED)[3:])]
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], *arrays], schema=_PARSED)


def sanitized(vouchers: DataFrame) -> DataFrame:
    """vch_id and the fragment with disallowed references and characters removed."""
    return vouchers.select("vch_id", sanitize_xml(F.col("fragment")).alias("fragment"))


def _parsed(vouchers: DataFrame) -> DataFrame:
    clean = vouchers.select(*[F.col(c).cast("long") for c in ("vch_id", "file_id", "seq")], sanitize_xml(F.col("fragment")))
    return clean.mapInArrow(_parse_batches, _PARSED_SQL)


def parse(vouchers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse fragments; return (parsed vouchers with a well_formed flag, malformed ones).

    Parsed vouchers keep their malformed rows (flagged) so that the flag is
    applied when entries are exploded rather than as a filter, which Spark
    would push below the parse and so parse every fragment twice. The
    malformed table has vch_id, file_id, seq and a reason.
    """
    p = _parsed(vouchers)
    bad = p.where(~F.col("well_formed")).select(
        "vch_id", "file_id", "seq", F.lit("malformed voucher XML").alias("reason"))
    return p, bad


def _header_texts() -> list[Column]:
    return [strip_ws(F.col(name)).alias(name) for name in HEADER_FIELDS.values()]


def headers(parsed: DataFrame) -> DataFrame:
    """vch_id, file_id, seq and the trimmed header texts ('' when absent)."""
    return parsed.select("vch_id", "file_id", "seq", *_header_texts())


def _entry_rows(parsed: DataFrame, *carry: Column, explode=F.posexplode) -> DataFrame:
    """Explode vouchers into entries, carrying ``carry`` columns along; malformed ones have none."""
    rows = parsed.select("vch_id", *carry, explode("entries").alias("entry_no", "entry"))
    texts = [strip_ws(F.col(f"entry.{c}")).alias(c) for c in ("ledger", "stock_item", "amount_raw")]
    return rows.select("*", *texts).drop("entry")


def entries(parsed: DataFrame) -> DataFrame:
    """One row per entry: vch_id, entry_no, ledger, stock_item, amount_raw.

    Ledger entries first, then inventory entries, each in document order.
    A voucher with no entries gives one row with empty names and null amount_raw.
    """
    return _entry_rows(parsed).select("vch_id", "entry_no", "ledger", "stock_item", "amount_raw")


def split_sign(amount_raw: Column) -> tuple[Column, Column]:
    """(unsigned DECIMAL(18,2) amount, 'Dr' for negative / 'Cr' / '' when amount_raw is null)."""
    value = F.coalesce(plain_amount_or_null(amount_raw), F.lit(0).cast("decimal(18,2)"))
    t = strip_ws(amount_raw)
    negative = F.coalesce(t.rlike(PLAIN_NUMBER) & (t.try_cast("double") < 0), F.lit(False))
    amount = F.when(amount_raw.isNull(), F.lit(0).cast("decimal(18,2)")).otherwise(F.abs(value))
    marker = (F.when(amount_raw.isNull(), F.lit(""))
              .when(negative, F.lit("Dr")).otherwise(F.lit("Cr")))
    return amount.cast("decimal(18,2)"), marker


def _line_columns() -> list[Column]:
    amount, marker = split_sign(F.col("amount_raw"))
    made = {"date": voucher_date_iso(F.col("date_raw")), "amount": amount, "dr_cr": marker}
    return [made[c].alias(c) if c in made else F.col(c) for c in RAW_LINE_COLUMNS]


def raw_lines(parsed: DataFrame) -> DataFrame:
    """The raw line table of well-formed parsed vouchers (columns :data:`RAW_LINE_COLUMNS`).

    Header fields and entries come from one pass over each voucher, without a join.
    """
    return _entry_rows(parsed, F.col("file_id"), F.col("seq"), *_header_texts()).select(*_line_columns())


def lines_and_malformed(parsed: DataFrame) -> DataFrame:
    """:func:`raw_lines` with a column ``malformed``, and one such row for each malformed fragment.

    Both come from one parse, to be stored together.
    """
    rows = _entry_rows(parsed, F.col("file_id"), F.col("seq"), F.col("well_formed"), *_header_texts(), explode=F.posexplode_outer)
    return rows.select(*_line_columns(), (~F.col("well_formed")).alias("malformed"))
