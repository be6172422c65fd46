"""Rule files, changed rules, settlement and hand-outs ahead of sales, worked out by hand."""

from __future__ import annotations

import datetime as dt
import os
import re

import pytest

from promolens import schemas
from promolens.operators import giveaways, quality, rewards, sales
from promolens.operators.cleaning import clean_giveaway_log, clean_sales_log
from promolens.plans import intake
from promolens.sources import rules as rule_io
from tests import fixture_data as fx

RULES = "outlet string, rule_pos int, item string, unit string, threshold long"


def _file(scratch, text):
    path = os.path.join(scratch, "rules.json")
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


@pytest.mark.parametrize("text", ["", "null", "[]", '{"North": 3}', '{"North": null}', '{"North": {"shirt": {"qty": "x"}}}', '{"North": {'])
def test_a_malformed_rule_file_fails(spark, scratch, text):
    with pytest.raises(Exception):
        rule_io.load_rules(rule_io.read_rule_file(spark, _file(scratch, text))).collect()


def test_stacked_rewards_follow_the_rule_file(spark, scratch):
    path = _file(scratch, """{"Silent": [{"reward": "cap", "unit": "dus", "threshold": 1}],
        "North": [{"reward": "cap", "unit": "dus", "threshold": 99}, {"reward": "pen", "unit": "botol", "threshold": 0},
                  {"reward": "bag", "unit": "dus", "threshold": 2}, {"reward": "cap", "unit": "botol", "required_qty": 3}],
        "East": []}""")
    lists = rule_io.read_rule_list_file(spark, path)
    got = rewards.rewards_stacked_in_rule_order(clean_sales_log(fx.sales_raw(spark)), rule_io.load_rule_lists(lists), lists)
    assert [tuple(r) for r in got.collect()] == [(2, "North", 1, "cap", 2), (2, "North", 3, "bag", 2)]


def test_rule_change(spark):
    old = spark.createDataFrame([("North", 1, "cap", "dus", 2), ("East", 1, "pen", "botol", 100), ("Silent", 1, "cap", "dus", 1)], RULES)
    new = spark.createDataFrame([("North", 1, "cap", "dus", 3), ("North", 2, "cap", "botol", 4), ("North", 3, "bag", "pack", 1)], RULES)
    assert fx.rows(rewards.rule_change_impact(clean_sales_log(fx.sales_raw(spark)), old, new)) == {
        ("North", "cap", 2, 2, 0), ("North", "bag", 0, 0, 0), ("East", "pen", 1, 0, -1)}


def test_period_baselines(spark):
    rows = [(1, fx.T0, "2025-07-01", "North", "dus", "2", "12"), (2, fx.T0, "2025-09-30", "North", "botol", "5", "5"),
            (3, fx.T0, "2025-10-01", "North", "dus", "9", "54"), (4, fx.T0, "2025-08-02", "East", "botol", "1", None),
            (5, fx.T0, "2025-06-30", "West", "botol", "9", "9"), (6, fx.T0, "2025-08-02", None, "botol", "9", "9")]
    clean = clean_sales_log(fx.sales_raw(spark, rows))
    assert fx.rows(sales.period_baselines(clean, dt.date(2025, 7, 1))) == {("North", 5), ("East", 0)}


def test_gifts_before_earned(spark):
    def at(day, hour):
        return dt.datetime(2025, 5, day, hour)
    sold = [(1, at(2, 9), None, "North", "botol", "2", None), (2, at(3, 9), None, "North", "botol", "2.5", None),
            (3, at(9, 9), None, "North", "botol", "90", None)]
    given = [(1, at(1, 8), None, "North", None, "cap", "1"),   # 1 given, nothing sold
             (2, at(3, 9), None, "North", None, "cap", "1"),   # 2 given, 4.5 bottles earn 2
             (3, at(3, 10), None, "North", None, "cap", "2"), (3, at(3, 10), None, "North", None, "cap", "2"),  # 6 given, 2 earned
             (4, at(9, 10), None, "North", None, "cap", "1"),  # 7 given, 47 earned
             (5, at(1, 8), None, "North", None, "mug", "9"), (6, at(1, 8), None, None, None, "cap", "9")]
    rules = spark.createDataFrame([("North", 1, "cap", "botol", 2)], RULES)
    got = giveaways.gifts_before_earned(clean_sales_log(fx.sales_raw(spark, sold)),
                                        clean_giveaway_log(spark.createDataFrame(given, schemas.GIVEAWAY_REPORTS)), rules)
    assert fx.rows(got) == {("North", "cap", at(1, 8), 3, 4.0)}
    # Hand-outs are put in order by gift, then once more among the sales.
    assert fx.exchanges_of(got, "received_at") == 2


def test_settlement(spark):
    earned = spark.createDataFrame([("North", "cap", 9), ("North", "pen", 2), ("East", "cap", 1)], "outlet string, item string, reward_qty long")
    given = spark.createDataFrame([("North", "cap", 4.0), ("West", "mug", 3.0), ("East", "cap", 2.0)], "outlet string, merch_type string, quantity double")
    stock = spark.createDataFrame([("North", "cap", 6), ("East", "cap", 1)], schemas.OPENING_STOCK)
    assert fx.rows(giveaways.settle(earned, given, stock)) == {
        ("North", "cap", 9, 4.0, 5.0, 2.0, 3.0), ("North", "pen", 2, 0.0, 2.0, 0.0, 2.0),
        ("East", "cap", 1, 2.0, 0.0, -1.0, 0.0), ("West", "mug", 0, 3.0, 0.0, -3.0, 0.0)}


def test_outlet_names_are_repaired(spark):
    known = spark.createDataFrame([("North Shop",), ("Twin",), ("TWIN",)], "outlet string")
    log = spark.createDataFrame([(i, n) for i, n in enumerate(["North Shop", " north\u00a0shop ", "twin", "Other", None])], "seq int, outlet string")
    assert fx.rows(quality.repair_outlet_names(log, known)) == {(0, "North Shop"), (1, "North Shop"), (2, "twin"), (3, "Other"), (4, None)}


def test_copies_and_names_are_repaired_in_one_exchange(spark):
    known = spark.createDataFrame([("North",), ("Twin",), ("TWIN",)], "outlet string")
    rows = [(i, name, str(i)) for i in range(40) for name in [("North", " north\u00a0", "twin", None)[i % 4]]]
    log = spark.createDataFrame(rows + rows[:9] + [(None, "NORTH", "1")], "seq long, outlet string, quantity string")
    got = quality.repaired_log(log, known)
    fixed = [(i, "North" if i % 4 == 1 else name, q) for i, name, q in rows] + [(None, "North", "1")]
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, fixed))
    assert fx.exchanges_of(got, "quantity") == 1


def test_unknown_names_are_compared_by_name_not_by_report(spark):
    known = spark.createDataFrame([("North",), ("East",)], "outlet string")
    log = spark.createDataFrame([(1, "North", "1"), (2, " east", "1"), (3, " east", "2"), (4, "West", "1"), (5, None, "1")],
                                "seq long, outlet string, quantity string")
    assert fx.rows(quality.unknown_names(log, known)) == {(" east",), ("West",), (None,)}
    repaired = quality.repaired_log(log, known)
    assert fx.rows(repaired) == {(1, "North", "1"), (2, "East", "1"), (3, "East", "2"), (4, "West", "1"), (5, None, "1")}
    plan = repaired._jdf.queryExecution().optimizedPlan().toString()
    scanned = [line for line in plan.splitlines() if "Filter" in line and "regexp_replace" in line]
    log_ids = {c for c in re.findall(r"outlet#\d+", " ".join(x for x in plan.splitlines() if "LogicalRDD" in x and "quantity#" in x))}
    assert log_ids and not [line for line in scanned if log_ids & set(re.findall(r"outlet#\d+", line))]


def test_a_repeated_refresh_adds_nothing(spark, data_root, scratch):
    folder, out = os.path.join(data_root, "sf0.001"), os.path.join(scratch, "refresh")
    seen = []
    for _ in range(2):
        ledger = fx.rows(intake.refresh_after_intake(spark, folder, out=out))
        seen.append((ledger, *[sorted(map(str, spark.read.parquet(f"{out}/{t}").collect()))
                               for t in ("sales_log", "giveaway_log", "stock", "rejects")]))
    assert seen[0] == seen[1] and all(seen[0])
