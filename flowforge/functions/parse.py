"""Parse exported packet and flow text into typed columns.

All parsers are plain column expressions (JVM-side, inside whole-stage
codegen) and never raise: text that is not a valid value becomes NULL. They are kept
short, because a projection that types a whole packet is one generated method, and the
JVM only compiles methods of up to 8000 bytes. The patterns match no missing text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str

# Text a packet dissector prints for "no value".
MISSING_TEXT = ("", "NA")

INT_PATTERN = r"^[+-]?[0-9]+$"
DIGITS_PATTERN = r"^[0-9]+$"
HEX_PATTERN = r"^(?:0[xX])?0*([0-9a-fA-F]{1,8})$"
EPOCH_PATTERN = r"^([0-9]+)(?:\.[0-9]*)?$"
MICROS_PATTERN = r"\.([0-9]{0,6})"
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def present_text(c: ColumnLike) -> Column:
    """The text, or NULL when it is NULL, empty or ``NA``."""
    col = _col(c)
    return F.when(~col.isin(*MISSING_TEXT), col)


def is_missing_text(c: ColumnLike) -> Column:
    """True when the text is NULL, empty or ``NA``."""
    col = _col(c)
    return col.isNull() | col.isin(*MISSING_TEXT)


def parse_int(c: ColumnLike, kind: str = "int") -> Column:
    """Decimal integer text to ``int``/``bigint``; anything else (or overflow) is NULL."""
    col = _col(c)
    return F.when(col.rlike(INT_PATTERN), col.try_cast(kind))


def parse_port(c: ColumnLike) -> Column:
    """A port: integer only if the text is all decimal digits (hex, empty: NULL)."""
    col = _col(c)
    return F.when(col.rlike(DIGITS_PATTERN), col.try_cast("int"))


def parse_double(c: ColumnLike) -> Column:
    """Decimal number text to double; NaN, infinities and junk are NULL."""
    col = _col(c)
    return F.when(col.rlike(DECIMAL_PATTERN), nan_to_null(col.try_cast("double")))


def parse_hex(c: ColumnLike) -> Column:
    """Hexadecimal text with or without ``0x`` (any case) to int; junk is NULL."""
    return F.conv(F.regexp_extract(_col(c), HEX_PATTERN, 1), 16, 10).try_cast("int")


def parse_epoch_us(c: ColumnLike) -> Column:
    """Epoch seconds text (``1700000000.123456789``) to whole microseconds.

    Exact: the integer and fraction parts are read as integers, and digits
    below a microsecond are dropped rather than rounded. Numbers too large for
    epoch seconds are NULL.
    """
    col = _col(c)
    whole = F.regexp_extract(col, EPOCH_PATTERN, 1).try_cast("bigint")
    micros = F.rpad(F.regexp_extract(col, MICROS_PATTERN, 1), 6, "0").try_cast("bigint")
    return F.try_add(F.try_multiply(whole, F.lit(1_000_000)), micros)


def nan_to_null(c: ColumnLike) -> Column:
    """NaN and infinities become NULL, so statistics skip them."""
    col = _col(c)
    return F.when(~F.isnan(col) & (F.abs(col) != F.lit(float("inf"))), col)


def blank_to_null(c: ColumnLike) -> Column:
    """NULL for NULL or whitespace-only text, else the text unchanged."""
    col = _col(c)
    return F.when(F.trim(col) != "", col)


def percent_decode(c: ColumnLike) -> Column:
    """Decode ``%XX`` escapes of a URI path; a literal ``+`` stays ``+``."""
    col = _col(c)
    return F.url_decode(F.regexp_replace(col, r"\+", "%2B"))


def base_name(c: ColumnLike) -> Column:
    """The last ``/``-separated segment of a path."""
    return F.regexp_extract(_col(c), r"([^/]*)$", 1)
