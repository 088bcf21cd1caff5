"""Column helpers: cell typing, id re-keying, genre ids, dates and case folding."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from cratedig.functions import (
    bool_cell,
    casefold,
    double_cell,
    genre_id,
    integer_cell,
    list_cell,
    release_date,
    uuid_from_id,
)


def _one(spark, expr_of, values, ddl="s string"):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(expr_of(F.col("s"))).collect()]


def test_integer_cells(spark):
    values = ["1234.0", "1234.9", "-5", "+7", "12.", "1e3", "1.2.3", " 12", "99999999999999999999", "NaN", None]
    assert _one(spark, lambda c: integer_cell(c)[0], values) == [1234, 1234, -5, 7, 12, None, None, None, None, None, None]
    assert _one(spark, lambda c: integer_cell(c)[1], values) == [True] * 5 + [False] * 5 + [True]
    assert _one(spark, lambda c: integer_cell(c, "int")[0], ["3000000000"]) == [None]


def test_double_cells(spark):
    values = ["0.5", "-1.5e-3", ".25", "1e999", "Infinity", "1.5d", "abc", None]
    assert _one(spark, lambda c: double_cell(c)[0], values) == [0.5, -0.0015, 0.25, None, None, None, None, None]
    assert _one(spark, lambda c: double_cell(c)[1], values) == [True, True, True, False, False, False, False, True]


def test_bool_cells(spark):
    assert _one(spark, lambda c: bool_cell(c)[0], ["1", "0", "true", None]) == [True, False, None, None]


def test_list_cells(spark):
    values = ['["a","b"]', "['a', 'b']", "[]", "[1,2]", '["a",null]', '["a"] x', '["a"', '["x\\"y"]']
    assert _one(spark, lambda c: list_cell(c)[0], values) == [
        ["a", "b"], ["a", "b"], [], None, None, None, None, ['x"y'],
    ]


def test_uuid_from_id(spark):
    values = ["0123456789abcdefABCDEF", "A" * 21 + "Q", "A" * 21 + "R", "A" * 21 + "f", "abc", None]
    one = "00000000-0000-0000-0000-000000000001"
    assert _one(spark, uuid_from_id, values) == ["d35db7e3-9ebb-f3d6-9b71-d79f00108310", one, one, one, None, None]


def test_uuid_from_id_can_fail(spark):
    df = spark.createDataFrame([("abc",)], "s string")
    with pytest.raises(Exception):
        df.select(uuid_from_id("s", on_error="fail")).collect()


def test_genre_id(spark):
    assert _one(spark, genre_id, ["rock"]) == ["9a1f3094-3126-9740-75db-d4d13c8018ac"]


def test_release_dates(spark):
    values = ["1999", "1999-07", "1999-07-04", "0000", "1600-01-01", "1999-02-30", "junk", None, "2262-04-11", "2262-04-12"]
    d = datetime.date
    assert _one(spark, release_date, values) == [
        d(1999, 1, 1), d(1999, 7, 1), d(1999, 7, 4), None, None, None, None, None, d(2262, 4, 11), None,
    ]


def test_casefold(spark):
    assert _one(spark, casefold, ["Straße", "ẞ", "ı", None, "STRASSE"]) == ["strasse", "ss", "ı", None, "strasse"]
