"""Versioned tables: whole versions for readers, changes by key for writers."""

from __future__ import annotations

import os

import pytest

from promolens.sources import versions
from promolens.sources.versions import VersionedTable

SCHEMA = "outlet string, item string, n long"


def _changed(table, keys, rows, batch):
    spark = table.spark
    table.update(spark.createDataFrame([(k,) for k in keys], "outlet string"), spark.createDataFrame(rows, SCHEMA), batch)
    return set(map(tuple, table.read().collect()))


@pytest.mark.parametrize("most", [50, 1])
def test_changes_replace_all_rows_of_a_key(spark, scratch, monkeypatch, most):
    monkeypatch.setattr(versions, "MAX_CHANGES", most)
    table = VersionedTable(spark, os.path.join(scratch, "table"), ["outlet"])
    with pytest.raises(FileNotFoundError):
        table.read()
    others = {(f"shop{i}", "cap", i) for i in range(9)}
    first = {("a", "cap", 1), ("a", "lamp", 2), (None, "cap", 3)} | others
    assert _changed(table, ["a", None], list(first), 0) == first
    assert _changed(table, ["a", None], [("a", "lamp", 7)], 1) == {("a", "lamp", 7)} | others
    assert _changed(table, ["a"], [("a", "cap", 9)], 1) == {("a", "lamp", 7)} | others  # batch 1 again
    assert _changed(table, [None, "b"], [(None, "cap", 5)], 2) == {("a", "lamp", 7), (None, "cap", 5)} | others
    assert table.batch() == 2 and len(table.state()["changes"]) == (2 if most > 1 else 0)


def test_a_write_that_fails_leaves_the_version_before(spark, scratch):
    table = VersionedTable(spark, os.path.join(scratch, "table"), ["outlet"])
    table.replace(spark.createDataFrame([("a", "cap", 1)], SCHEMA), 0)
    broken = spark.createDataFrame([("a", "cap", 1)], SCHEMA).selectExpr("outlet", "item", "n + raise_error('stopped') AS n")
    with pytest.raises(Exception, match="stopped"):
        table.replace(broken, 1)
    assert set(map(tuple, table.read().collect())) == {("a", "cap", 1)} and table.batch() == 0
