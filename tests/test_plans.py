"""Physical plans stay JVM-side, prune columns, push filters and shuffle once."""

from __future__ import annotations

import contextlib
import io
import os
import re

from promolens.plans import rewards as reward_jobs


def _formatted(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_ledger_plan_has_no_python_and_one_log_scan(spark, sf_small):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        df = reward_jobs.merchandise_ledger(spark, sf_small)
        plan = _formatted(df)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "PythonUDF" not in plan and "EvalPython" not in plan
    assert len(re.findall(r"Location: \S+ \[[^\]]*sales_reports", plan)) == 1
    # The log is aggregated map-side, then shuffled once on outlet.
    assert "HashAggregate" in plan
    assert len(re.findall(r"Arguments: hashpartitioning\(outlet#", plan)) == 1


def test_heavy_outlet_total_reuses_the_count_shuffle(spark, sf_small):
    from promolens.plans import logs
    df = logs.approx_heavy_outlets(spark, sf_small)
    df.collect()
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    # After execution the scalar total reads the per-outlet counts' shuffle
    # instead of scanning the log a second time.
    assert "ReusedExchange" in buf.getvalue()


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_jobs_read_the_log_once(spark, sf_small):
    from promolens.operators.rewards import rewards_strict
    from promolens.plans import common, giveaways, logs
    assert _plan(giveaways.estimated_sales_detail(spark, sf_small)).count("giveaway_reports.parquet") == 1
    assert "SortAggregate" not in _plan(logs.dedup_sales_log(spark, sf_small))
    clean = common.clean_sales(spark, sf_small)
    known = spark.createDataFrame(clean.select("outlet").distinct().collect(), "outlet string")
    strict = rewards_strict(clean, common.rules(spark, sf_small), known)
    assert "sales_reports.parquet" not in _plan(strict)  # it goes on from the totals that were checked
