"""Dashboards publish tables equal to the single jobs, from one read."""

from __future__ import annotations

import os

from promolens.plans import dashboards, rewards
from tests import fixture_data as fx


def _as_set(df):
    return {tuple(r) for r in df.collect()}


def test_giveaway_dashboard_on_missing_log_is_empty(spark, scratch):
    folder = os.path.join(scratch, "tables")
    fx.rates(spark).write.parquet(os.path.join(folder, "giveaway_rates.parquet"))
    fx.stock(spark).write.parquet(os.path.join(folder, "opening_stock.parquet"))
    out = os.path.join(scratch, "dash")
    assert dashboards.giveaway_dashboard(spark, folder, out).count() == 0
    stock = spark.read.parquet(f"{out}/giveaway_stock")
    assert _as_set(stock.select("outlet", "used")) == {("Harbor", 0.0), ("Mill", 0.0), ("Ridge", 0.0)}
