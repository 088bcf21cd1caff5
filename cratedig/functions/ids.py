"""Stable keys: source ids re-keyed to UUIDs and genre names hashed to UUID-shaped ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A source id: 22 characters of the URL-safe base64 alphabet and nothing after them, not even a line break.
ID_PATTERN = r"^[A-Za-z0-9_-]{22}\z"


def _dashed(hex_col: Column) -> Column:
    """32 lower-case hex digits printed as 8-4-4-4-12."""
    return F.concat_ws(
        "-",
        F.substring(hex_col, 1, 8),
        F.substring(hex_col, 9, 4),
        F.substring(hex_col, 13, 4),
        F.substring(hex_col, 17, 4),
        F.substring(hex_col, 21, 12),
    )


def is_source_id(col: Column) -> Column:
    return col.rlike(ID_PATTERN)


def uuid_from_id(col: Column | str, on_error: str = "null") -> Column:
    """Read a 22-character id plus ``==`` as URL-safe base64; print the 16 bytes as a UUID.

    22 characters carry 132 bits, so the low four bits of the last character are
    dropped and ids differing only there map to the same UUID. Text that is not a
    source id gives null (``on_error='null'``) or fails the job (``'fail'``).
    """
    c = F.col(col) if isinstance(col, str) else col
    raw = F.unbase64(F.concat(F.translate(c, "-_", "+/"), F.lit("==")))
    good = _dashed(F.lower(F.hex(raw)))
    if on_error == "fail":
        bad = F.raise_error(F.concat(F.lit("not a source id: "), c))
        return F.when(c.isNull(), F.lit(None)).when(is_source_id(c), good).otherwise(bad)
    return F.when(is_source_id(c), good)


def genre_id(col: Column | str) -> Column:
    """MD5 of the UTF-8 text as dashed lower-case hex; no version bits are set."""
    c = F.col(col) if isinstance(col, str) else col
    return _dashed(F.md5(c))
