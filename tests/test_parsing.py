"""Measure and date parsing on odd text, against a plain-Python statement of the rules."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from promolens.functions.parsing import parse_measure, parse_report_date, report_date_format

MEASURES = ["3", " 7", "12 ", "\t5\t", "-4", "+2", "2.75", "5.", ".5", ".", "", "3d", "2f", "1e2", "NaN",
            "inf", "-inf", "1,5", "n/a", "tiga", "５", "--", "0x1p3", "1 000", None, "5\n"]


def expected_measure(text):
    if text is None:
        return None
    t = text.strip(" \t")
    return float(t) if re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", t) else None


def expected_date(text, formats):
    if text is None:
        return None
    t = text.strip(" ")
    for f in formats:
        if f == "iso":
            m = re.match(r"([0-9]{4}-[0-9]{2}-[0-9]{2})([ T]|$)", t)
            if m and not t.endswith("\n"):
                try:
                    return dt.date.fromisoformat(m.group(1))
                except ValueError:
                    pass
        if f == "dmy" and re.fullmatch(r"[0-9]{2}/[0-9]{2}/[0-9]{4}", t):
            try:
                return dt.datetime.strptime(t, "%d/%m/%Y").date()
            except ValueError:
                pass
    return None


def test_measures(spark):
    df = spark.createDataFrame([(m,) for m in MEASURES], "t string")
    got = [r["v"] for r in df.select(parse_measure("t").alias("v")).collect()]
    assert got == [expected_measure(m) for m in MEASURES]


DATES = ["2025-05-01", " 2025-05-01 ", "2025-05-01 10:15:00", "2025-05-01T10:15", "2025-05-01x", "2025-02-31",
         "2025-13-40", "31/02/2025", "01/08/2025", "1/8/2025", "kemarin", "n/a", "", None, "2025-4-1"]


def test_dates(spark):
    df = spark.createDataFrame([(d,) for d in DATES], "t string")
    out = df.select(parse_report_date("t").alias("iso"), parse_report_date("t", ("iso", "dmy")).alias("both"),
                    report_date_format("t").alias("fmt")).collect()
    assert [r["iso"] for r in out] == [expected_date(d, ["iso"]) for d in DATES]
    assert [r["both"] for r in out] == [expected_date(d, ["iso", "dmy"]) for d in DATES]
    fmts = ["none" if r["both"] is None else ("iso" if r["iso"] is not None else "dmy") for r in out]
    assert [r["fmt"] for r in out] == fmts


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet="0123456789.+- \tex,", max_size=8)), min_size=1, max_size=30))
def test_measure_property(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_measure(F.col("t"))).collect()]
    assert got == [expected_measure(t) for t in texts]
