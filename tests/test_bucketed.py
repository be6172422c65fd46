"""Logs bucketed by row id, to which merges add what is new."""

from __future__ import annotations

import os

import pytest

from promolens import schemas
from promolens.sources.bucketed import KeyedLog
from tests import fixture_data as fx


def _log(spark, path, **kw):
    return KeyedLog(spark, path, spark.createDataFrame([], schemas.SALES_REPORTS), **kw)


def _ids(log):
    return sorted(r["seq"] for r in log.rows().collect())


def test_only_new_files_of_a_log_are_read(spark, scratch):
    source, rows = os.path.join(scratch, "source"), fx.sales_raw(spark)
    rows.where("seq <= 4").coalesce(1).write.parquet(f"{source}/part=1")
    log = _log(spark, os.path.join(scratch, "log"))
    assert log.follow(source) == 1 and _ids(log) == [1, 2, 3, 4]
    rows.where("seq >= 3").coalesce(1).write.parquet(f"{source}/part=2")
    assert log.follow(source) == 1 and log.follow(source) == 0
    assert _ids(log) == list(range(1, 11))


def test_a_file_exported_again_under_its_name_is_read_again(spark, scratch):
    source, rows = os.path.join(scratch, "sales.parquet"), fx.sales_raw(spark)
    log = _log(spark, os.path.join(scratch, "log"))
    for upto in (4, 9):
        rows.where(f"seq <= {upto}").toPandas().to_parquet(source, coerce_timestamps="us")
        assert log.follow(source) == 1
    assert _ids(log) == list(range(1, 10))


def test_what_is_stored_is_neither_shuffled_nor_looked_for_elsewhere(spark, scratch):
    path, rows = os.path.join(scratch, "log"), fx.sales_raw(spark)
    log = _log(spark, path, buckets=5)
    log.add(rows)
    with pytest.raises(ValueError, match="buckets"):
        _log(spark, path, buckets=7)
    log = _log(spark, path)  # the session has another number of partitions
    log.add(rows)
    assert log.buckets == 5 and _ids(log) == list(range(1, 11))
    once = rows.repartition(5, "seq").dropDuplicates(["seq"]).hint("merge")
    plan = once.join(log.rows().select("seq"), "seq", "left_anti")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
