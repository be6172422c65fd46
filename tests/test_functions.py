"""Unit math, whole numbers and display labels."""

from __future__ import annotations

from promolens.functions import (floor_div, is_whole_at_least, liters_on_read, liters_on_submit,
                                 )


def test_liters_by_unit(spark):
    df = spark.createDataFrame([(2.0, "dus"), (2.0, "botol"), (2.0, "pack"), (2.0, None)], "q double, u string")
    got = [tuple(r) for r in df.select(liters_on_read("q", "u"), liters_on_submit("q", "u")).collect()]
    assert got == [(12.0, 12.0), (2.0, 2.0), (2.0, 12.0), (2.0, 12.0)]


def test_floor_division_rounds_down(spark):
    df = spark.createDataFrame([(7.0, 2), (-7.0, 2), (6.0, 3), (2.75, 1)], "t double, n long")
    assert [r[0] for r in df.select(floor_div("t", "n")).collect()] == [3, -4, 2, 2]


def test_whole_quantity_check(spark):
    df = spark.createDataFrame([(1.0,), (0.0,), (2.5,), (-3.0,), (None,), (float("nan"),), (float("inf"),)], "q double")
    assert [r[0] for r in df.select(is_whole_at_least("q")).collect()] == [True, False, False, False, False, False,
                                                                           False]
