"""Column expressions for the four-counter traffic record.

The record holds, in this order, up packets, down packets, up payload and down
payload, each a signed 64-bit integer. Its text form is the four numbers in
plain signed decimal joined by tabs; its binary form is the four numbers as
8-byte big-endian two's complement, 32 bytes in all. A key is routed to route
0 when it is exactly 11 UTF-16 code units long and to route 1 otherwise.

All expressions here are built-in Spark functions, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyfs.schemas import COUNTERS

RECORD_BYTES = 32
ROUTED_KEY_UNITS = 11


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def counters_present(counters=COUNTERS) -> Column:
    """True when all four counters are non-null."""
    cond = None
    for c in counters:
        part = _c(c).isNotNull()
        cond = part if cond is None else cond & part
    return cond


def is_valid_kpi(key="key", counters=COUNTERS) -> Column:
    """A usable record: the key and all four counters are non-null."""
    return _c(key).isNotNull() & counters_present(counters)


def utf16_units(key) -> Column:
    """Length of a string in UTF-16 code units (a supplementary character counts two)."""
    return (F.octet_length(F.encode(_c(key), "UTF-16BE")) / 2).cast("int")


def route_of(key="key") -> Column:
    """0 for keys of exactly eleven UTF-16 code units, 1 for all others.

    Only the length counts: no trimming and no digit test. A null key is an
    error, never a silent route.
    """
    k = _c(key)
    return (F.when(k.isNull(), F.raise_error(F.lit("route of a null key")))
            .when(utf16_units(k) == ROUTED_KEY_UNITS, F.lit(0))
            .otherwise(F.lit(1))).cast("int")


def line_safe_key(key="key") -> Column:
    """True when a key can be written on one text line (no tab, CR or LF)."""
    return ~_c(key).rlike("[\t\r\n]")


def counters_text(counters=COUNTERS) -> Column:
    """The record's own text form: four signed decimals joined by tabs, no key."""
    return F.concat_ws("\t", *[_c(c).cast("string") for c in counters])


def keyed_text(key="key", counters=COUNTERS) -> Column:
    """Key, tab, then the record's text form."""
    return F.concat_ws("\t", _c(key), *[_c(c).cast("string") for c in counters])


def _long_bytes(col) -> Column:
    # hex() of a bigint is its two's complement in upper-case hex without
    # leading zeros; pad to 16 digits and turn back into 8 bytes.
    return F.unhex(F.lpad(F.hex(_c(col)), 16, "0"))


def pack_record(counters=COUNTERS) -> Column:
    """The packed 32-byte record: four 8-byte big-endian two's complement longs."""
    return F.concat(*[_long_bytes(c) for c in counters])


def record_hex(counters=COUNTERS) -> Column:
    """The packed record as 64 upper-case hexadecimal digits."""
    return F.concat(*[F.lpad(F.hex(_c(c)), 16, "0") for c in counters])


def unpack_field(record, index: int) -> Column:
    """Counter number ``index`` (0-3) of a packed record, as a signed long."""
    part = F.substring(_c(record), 1 + 8 * index, 8)
    # conv with a negative target base reads the 64-bit value as signed.
    return F.conv(F.hex(part), 16, -10).cast("long")


def unpack_record(record="record", names=COUNTERS) -> list[Column]:
    return [unpack_field(record, i).alias(n) for i, n in enumerate(names)]


def is_decodable(record="record") -> Column:
    r = _c(record)
    return r.isNotNull() & (F.octet_length(r) == RECORD_BYTES)
