"""Typing of landing-table text cells.

Each helper returns ``(value, ok)``: the typed value, and a flag that is false
when a non-null cell does not parse as its type or does not fit it. Loaders use
the flag to set rows aside instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters of decimal text, and of decimal or exponent text. A cell made only of
# these that also parses as a double is a number in that notation (the parser
# rejects misplaced signs, points and exponents; suffixes, spaces, 'NaN' and
# 'Infinity' are excluded by the character set). Cheaper than a regex per cell.
DECIMAL_CHARS = "0123456789.+-"
FLOAT_CHARS = "0123456789.eE+-"
# A JSON array of strings, double- or single-quoted, possibly empty.
_STR = r"""(?:"(?:[^"\\]++|\\.)*+"|'(?:[^'\\]++|\\.)*+')"""
STRING_ARRAY_TEXT = rf"^\[\s*(?:{_STR}(?:\s*,\s*{_STR})*+)?\s*\]$"


def _ok(cell: Column, value: Column) -> Column:
    return cell.isNull() | value.isNotNull()


def _only(cell: Column, chars: str) -> Column:
    return F.translate(cell, chars, "") == ""


def integer_cell(cell: Column, type_name: str = "bigint") -> tuple[Column, Column]:
    """Integer part of a decimal number: '1234.0' and '1234.9' give 1234; overflow fails."""
    whole = F.substring_index(cell, ".", 1)
    whole = F.when(whole.isin("", "+", "-"), F.lit("0")).otherwise(whole)
    is_decimal = _only(cell, DECIMAL_CHARS) & cell.try_cast("double").isNotNull()
    value = F.when(is_decimal, whole.try_cast(type_name))
    return value, _ok(cell, value)


def double_cell(cell: Column) -> tuple[Column, Column]:
    """Decimal or exponent text as a finite double."""
    parsed = cell.try_cast("double")
    value = F.when(_only(cell, FLOAT_CHARS) & (F.abs(parsed) < F.lit(float("inf"))), parsed)
    return value, _ok(cell, value)


def bool_cell(cell: Column) -> tuple[Column, Column]:
    """'1' is true, '0' false; other text fails."""
    value = F.when(cell == "1", F.lit(True)).when(cell == "0", F.lit(False))
    return value, _ok(cell, value)


def list_cell(cell: Column) -> tuple[Column, Column]:
    """A JSON array of strings (or the single-quoted form) as ``array<string>``."""
    value = F.when(cell.rlike(STRING_ARRAY_TEXT), F.from_json(cell, "array<string>"))
    return value, _ok(cell, value)


def empty_as_null(cell: Column) -> Column:
    return F.when(cell != "", cell)
