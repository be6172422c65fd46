"""Monitoring estimates stay within their stated error, and variant names
find the outlet they most likely mean."""

from __future__ import annotations

from promolens import schemas
from promolens.operators import cleaning, quality
from promolens.plans import logs
from promolens.plans.common import clean_sales
from tests import fixture_data as fx


def test_reporting_outlet_estimate_within_three_percent(spark, sf_medium):
    got = logs.approx_reporting_outlets(spark, sf_medium).first()
    clean = clean_sales(spark, sf_medium)
    exact = clean.where("outlet is not null").select("outlet").distinct().count()
    assert abs(got["outlets_estimate"] - exact) <= 0.03 * exact
    assert got["rows"] == clean.where("outlet is not null").count()


def test_heavy_outlets_bounds(spark, sf_medium):
    got = {r["outlet"]: r["share"] for r in logs.approx_heavy_outlets(spark, sf_medium).collect()}
    clean = clean_sales(spark, sf_medium).where("outlet is not null")
    total = clean.count()
    exact = {r["outlet"]: r["count"] / total for r in clean.groupBy("outlet").count().collect()}
    assert {o for o, s in exact.items() if s >= 0.01} <= set(got)
    assert all(exact[o] >= 0.008 for o in got)
    assert all(abs(got[o] - exact[o]) <= 0.05 * exact[o] for o in got)


def test_unknown_outlet_suggestions(spark):
    # Made-up variants of known names: case, a no-break space, surrounding spaces, an ambiguous one.
    docs = spark.createDataFrame([("Toko Maju", "{}"), ("Depot Jaya", "{}"), ("depot jaya ", "{}")], schemas.RULE_DOCS)
    rows = [(1, fx.T0, "2025-05-01", "TOKO MAJU", "botol", "1", "1"),
            (2, fx.T0, "2025-05-01", "Toko\u00a0Maju", "botol", "2", None),
            (3, fx.T0, "2025-05-01", "  toko maju", "botol", "3", "3"),
            (4, fx.T0, "2025-05-01", "DEPOT JAYA", "botol", "4", "4"),
            (5, fx.T0, "2025-05-01", "Toko Maju", "botol", "5", "5"),
            (6, fx.T0, "2025-05-01", None, "botol", "6", "6"),
            (7, fx.T0, "2025-05-01", "Elsewhere", "botol", "7", "7")]
    clean = cleaning.clean_sales_log(fx.sales_raw(spark, rows))
    from promolens.sources.rules import known_outlets
    got = fx.rows(quality.unknown_outlet_reports(clean, known_outlets(docs)))
    assert got == {("TOKO MAJU", 1, 1.0, 1, "Toko Maju"), ("Toko\u00a0Maju", 1, 0.0, 2, "Toko Maju"),
                   ("  toko maju", 1, 3.0, 3, "Toko Maju"), ("DEPOT JAYA", 1, 4.0, 4, None),
                   (None, 1, 6.0, 6, None), ("Elsewhere", 1, 7.0, 7, None)}


def test_copies_are_compared_after_rows_are_dealt_out(spark):
    """Before that, a task would hold nearly every row of its file in memory."""
    raw = fx.sales_raw(spark, [fx.SALES_ROWS[0], *fx.SALES_ROWS])
    for found, rows in ((cleaning.dedup_log(raw), len(fx.SALES_ROWS)), (cleaning.resent_reports(raw), 1)):
        read = found._jdf.queryExecution().executedPlan().toString().split("Exchange")
        assert len(read) == 2 and "Aggregate" in read[0] and "Aggregate" not in read[1]
        assert found.count() == rows
