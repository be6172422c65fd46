"""Round trips and refusals of the readers and sinks."""

from __future__ import annotations

import os

import pytest

from promolens import schemas
from promolens.operators import cleaning
from promolens.sources import rules as rule_io
from promolens.sources.sinks import append_reports, publish
from promolens.sources.tables import dimension, read_log
from tests import fixture_data as fx


def test_missing_log_is_empty_only_when_allowed(spark, scratch):
    missing = os.path.join(scratch, "nothing-here")
    empty = read_log(spark, missing, missing_ok=True)
    assert empty.count() == 0 and empty.schema == schemas.SALES_REPORTS
    with pytest.raises(Exception):
        read_log(spark, missing).count()


def test_wrong_shaped_rule_document_fails(spark):
    bad = spark.createDataFrame([("North", '["not", "a", "map"]')], schemas.RULE_DOCS)
    with pytest.raises(Exception):
        rule_io.load_rules(bad).collect()


def test_rules_keep_order_and_quarantine(spark):
    docs = spark.createDataFrame([
        ("A", '{"z": {"unit": "dus", "qty": 3}, "a": {"unit": "botol", "qty": 0}, '
              '"m": {"unit": "pack"}, "b": {"unit": "botol", "qty": null}, "c": {"unit": "Dus", "qty": 5}}'),
        ("B", "{}"),
    ], schemas.RULE_DOCS)
    lists = spark.createDataFrame([("A", ['{"reward": "x", "unit": "dus", "required_qty": -1}',
                                          '{"reward": "x", "unit": "botol", "threshold": 4}']),
                                   ("C", [])], schemas.RULE_LISTS)
    assert [tuple(r) for r in rule_io.load_rules(docs).orderBy("rule_pos").collect()] == [
        ("A", 1, "z", "dus", 3), ("A", 5, "c", "Dus", 5)]
    assert fx.rows(rule_io.known_outlets(docs)) == {("A",), ("B",)}
    assert fx.rows(rule_io.load_rule_lists(lists)) == {("A", 2, "x", "botol", 4)}
    assert fx.rows(rule_io.rule_problems(docs, lists)) == {
        ("docs", "A", 2, "a", "botol", 0, "not_positive"), ("docs", "A", 3, "m", "pack", None, "missing"),
        ("docs", "A", 4, "b", "botol", None, "missing"), ("lists", "A", 1, "x", "dus", -1, "not_positive")}


def test_append_and_publish(spark, scratch):
    log = os.path.join(scratch, "log")
    append_reports(fx.sales_raw(spark).limit(3), log)
    append_reports(fx.sales_raw(spark).limit(2), log)
    assert spark.read.parquet(log).count() == 5
    paths = publish({"a": fx.baselines(spark), "b": fx.rates(spark)}, os.path.join(scratch, "pub"))
    assert spark.read.parquet(paths["a"]).count() == 2 and spark.read.parquet(paths["b"]).count() == 3


def test_mixed_log_widens_schema(spark):
    mixed = cleaning.mixed_log(fx.sales_raw(spark), fx.giveaways_raw(spark))
    assert mixed.count() == 14
    g = mixed.where("kind = 'giveaway'").select("unit", "liters_sold").distinct().collect()
    assert [tuple(r) for r in g] == [(None, None)]


def test_dimension_from_mapping(spark):
    d = dimension(spark, {"North": {"shirt": 2}, "East": {"cap": 3}}, schemas.GIVEAWAY_RATES)
    assert fx.rows(d) == {("North", "shirt", 2), ("East", "cap", 3)}


def test_rule_files(spark, scratch):
    doc = os.path.join(scratch, "rules.json")
    with open(doc, "w", encoding="utf-8") as f:
        f.write('{"North": {"shirt": {"unit": "dus", "qty": 3}, "cloth": {"unit": "botol", "qty": 2}},\n'
                ' "South": {}}')
    lst = os.path.join(scratch, "rule_lists.json")
    with open(lst, "w", encoding="utf-8") as f:
        f.write('{"North": [{"reward": "shirt", "unit": "dus", "required_qty": 3},'
                ' "{\\"reward\\": \\"cloth\\", \\"unit\\": \\"botol\\", \\"threshold\\": 2}"]}')
    docs = rule_io.read_rule_file(spark, doc)
    assert [tuple(r) for r in rule_io.load_rules(docs).orderBy("rule_pos").collect()] == [
        ("North", 1, "shirt", "dus", 3), ("North", 2, "cloth", "botol", 2)]
    assert fx.rows(rule_io.known_outlets(docs)) == {("North",), ("South",)}
    assert fx.rows(rule_io.load_rule_lists(rule_io.read_rule_list_file(spark, lst))) == {
        ("North", 1, "shirt", "dus", 3), ("North", 2, "cloth", "botol", 2)}


def test_localized_views(spark):
    clean = cleaning.clean_sales_log(fx.sales_raw(spark))
    assert cleaning.localized_view(clean).columns == ["Tanggal", "Nama Toko", "Unit", "Qty", "Liter"]
    assert cleaning.localized_view(clean, "merchandise").columns == ["Nama Toko", "Unit", "Qty"]
    tx = cleaning.localized_view(clean, "transactions")
    assert tx.columns == ["Tanggal", "Nama Toko", "Promo", "Qty", "Liter"] and tx.count() == 8


def test_log_folder_with_mixed_file_schemas(spark, scratch):
    folder = os.path.join(scratch, "log")
    fx.sales_raw(spark).where("seq <= 3").write.parquet(os.path.join(folder, "a"))
    fx.sales_raw(spark).where("seq > 3").drop("liters_sold").write.parquet(os.path.join(folder, "b"))
    log = read_log(spark, folder, recursiveFileLookup="true")
    assert log.schema == schemas.SALES_REPORTS and log.count() == 10
    assert log.where("liters_sold is not null").count() == 3


def test_csv_log_reads_by_name_and_refuses_reordered_columns(spark, scratch):
    good = os.path.join(scratch, "good.csv")
    bad = os.path.join(scratch, "bad.csv")
    with open(good, "w", encoding="utf-8") as f:
        f.write("seq,received_at,date,outlet,unit,quantity,liters_sold\n"
                "1,2025-05-01 10:00:00,2025-05-01, North ,dus,2,12\n")
    with open(bad, "w", encoding="utf-8") as f:
        f.write("seq,received_at,date,unit,outlet,quantity,liters_sold\n"
                "1,2025-05-01 10:00:00,2025-05-01,dus,North,2,12\n")
    rows = read_log(spark, good, fmt="csv").collect()
    assert [(r["outlet"], r["unit"], r["quantity"]) for r in rows] == [(" North ", "dus", "2")]
    with pytest.raises(Exception):
        read_log(spark, bad, fmt="csv").collect()
