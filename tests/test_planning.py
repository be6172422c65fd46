"""Planning and recovery jobs against plain Python over made-up rows."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from promolens import schemas
from promolens.operators import cleaning, notices, planning, recovery
from promolens.operators.running import with_earlier
from promolens.plans import recovery as recovery_jobs
from promolens.plans import rewards as reward_jobs
from promolens.sources import rules as rule_io
from promolens.streaming import live
from tests import fixture_data as fx


def test_earlier_totals_of_a_key_that_holds_most_rows(spark):
    rng = random.Random(3)
    rows = [("big" if rng.random() < 0.8 else None if rng.random() < 0.3 else "small", i, rng.randint(-5, 9)) for i in range(400)]
    got = with_earlier(spark.createDataFrame(rows, "k string, i long, v long").repartition(7), ["k"], ["i"],
                       {"total": ("sum", F.col("v")), "most": ("max", F.col("v"))})
    before = {}
    expected = set()
    for k, i, v in rows:
        seen = before.setdefault(k, [])
        expected.add((k, i, v, sum(seen), max(seen, default=None)))
        seen.append(v)
    assert fx.rows(got) == expected


def test_transfers_pair_spare_gifts_with_missing_ones_in_line(spark):
    rng = random.Random(9)
    rows = [(f"shop{i:03d}", item, rng.choice((0, 0, 3, 40)), 0) if rng.random() < 0.5 else (f"shop{i:03d}", item, 0, rng.choice((0, 1, 25)))
            for i in range(120) for item in ("cap", "lamp", "mug")]
    balance = spark.createDataFrame(rows, "outlet string, item string, spare long, missing long")
    moves, left = {}, {}
    for item in ("cap", "lamp", "mug"):
        spare, missing = ([o for o, i, *n in sorted(rows) if i == item for _ in range(n[k])] for k in (0, 1))
        for a, b in zip(spare, missing):
            moves[item, a, b] = moves.get((item, a, b), 0) + 1
        for o in missing[len(spare):]:
            left[o, item] = left.get((o, item), 0) + 1
    moved = planning.transfers(balance)
    assert fx.rows(moved) == {(*k, n) for k, n in moves.items()}
    assert fx.rows(planning.still_to_buy(balance, moved)) == {(*k, n) for k, n in left.items()}


def test_fitted_thresholds_are_the_smallest_that_stock_covers(spark):
    cases = [(f"s{i}", total, n, stock) for i, (total, n, stock) in enumerate(
        (t, n, s) for t in (0.0, 0.5, 29.9, 30.0, 31.0, 1e6, -4.0) for n in (1, 3, 7) for s in (None, -2, 0, 1, 9, 10))]
    totals = spark.createDataFrame([(o, t, 0.0) for o, t, _, _ in cases if t], "outlet string, bottles double, cartons double")
    rules = spark.createDataFrame([(o, 1, "cap", "botol", n) for o, _, n, _ in cases], "outlet string, rule_pos int, item string, unit string, threshold long")
    stock = spark.createDataFrame([(o, "cap", s) for o, *_, s in cases if s is not None], schemas.OPENING_STOCK)
    got = {r.outlet: r for r in planning.fitted_rules(totals, rules, stock).collect()}
    for o, total, n, s in cases:
        r, new = got[o], n
        if s is not None and total // n > max(s, 0):
            new = next(k for k in (int(total // (max(s, 0) + 1)) + d for d in range(3)) if k >= n and total // k <= max(s, 0))
            assert new == n or total // (new - 1) > max(s, 0)
        assert (r.threshold, r.earned, r.new_threshold, r.new_earned) == (n, total // n, new, total // new)


def test_new_rules_make_a_rule_file_that_the_ledger_reads(spark, sf_small, scratch):
    fitted = {(r.outlet, r.item): r.new_threshold for r in reward_jobs.fit_rules_to_stock(spark, sf_small, scratch).collect()}
    docs = rule_io.read_rule_file(spark, f"{scratch}/rule_file")
    stored = spark.read.parquet(os.path.join(sf_small, "rule_docs.parquet"))
    entries = {(r.outlet, r.rule_pos, r.item, r.unit): r.threshold for r in rule_io.rule_doc_entries(docs).collect()}
    before = {(r.outlet, r.rule_pos, r.item, r.unit): r.threshold for r in rule_io.rule_doc_entries(stored).collect()}
    assert entries == {k: fitted[k[0], k[2]] if n and n > 0 else n for k, n in before.items()}
    assert reward_jobs.ledger_from_rule_file(spark, sf_small, f"{scratch}/rule_file").count() > 0


def test_gifts_that_rest_on_unusual_reports(spark):
    rows = [(i, fx.T0, "2025-05-01", "North", "dus", q, None) for i, q in enumerate(["1", "2", "2", "3", "-1", "0", "41"])]
    rows += [(20, fx.T0, "2025-05-01", "East", "botol", "500", None), (21, fx.T0, "2025-05-01", None, "botol", "900", None)]
    flagged = planning.unusual_reports(cleaning.clean_sales_log(fx.sales_raw(spark, rows)))
    assert [r.seq for r in flagged.where("unusual").collect()] == [6]
    rules = spark.createDataFrame([("North", 1, "cap", "dus", 5), ("North", 2, "mug", "dus", 100), ("East", 1, "cap", "botol", 9)],
                                  "outlet string, rule_pos int, item string, unit string, threshold long")
    assert fx.rows(planning.gifts_at_stake(flagged, rules)) == {("North", "cap", 9, 1, 8, 1)}


def test_forecast_uses_only_what_had_arrived(spark):
    def report(seq, day, liters, at=dt.datetime(2025, 8, 20)):
        return seq, at, day, "North", "botol", "1", liters

    rows = [report(1, "2025-04-03", "10"), report(2, "2025-05-03", "30"), report(3, "2025-06-03", "9000"), report(4, "2025-07-30", "40"),
            report(5, "2025-08-30", "7", dt.datetime(2025, 9, 1)), report(6, "2025-09-02", "1")]
    clean = cleaning.clean_sales_log(fx.sales_raw(spark, rows))
    assert fx.rows(planning.liters_forecast(clean, dt.date(2025, 9, 1))) == {("North", 30.0)}


def test_one_worksheet_becomes_two_logs(spark, scratch):
    sheet = spark.createDataFrame([
        ("2025-05-01", "North", None, None, "dus", "2", "12"), ("2025-05-01", "North", None, None, None, "1", ""),
        ("2025-05-01", "North", None, "cap", None, "3", None), ("2025-05-01", "East", "Buy 5L", None, None, "x", None),
        ("2025-05-01", "East", None, "cap", "dus", "4", None), ("2025-05-01", "East", None, None, None, "4", None),
        (None,) * 7], ", ".join(f"{c} string" for c in recovery.SHEET_FIELDS))
    assert fx.rows(recovery_jobs.split_shared_worksheet(sheet, scratch)) == {("North", 2, 12.0, 1, 3.0)}
    assert [spark.read.parquet(f"{scratch}/{t}").count() for t in ("sales_log", "giveaway_log", "undecided")] == [2, 2, 2]


def test_lost_reports_come_back_as_often_as_they_were_there(spark, scratch):
    a, b, c = (("2025-05-01", shop, "dus", n, None) for shop, n in (("North", "1"), ("North", ""), (None, None)))
    blank, schema = (None,) * 5, ", ".join(f"{f} string" for f in cleaning.SALES_FIELDS)
    earlier = spark.createDataFrame([a, a, a, b, c, blank, blank], schema)
    later = spark.createDataFrame([a, b, b, blank], schema)
    assert fx.rows(recovery_jobs.restore_lost_reports(earlier, later, scratch)) == {(*a, 3, 1, 2), (*c, 1, 0, 1)}
    restored = spark.read.parquet(f"{scratch}/restored_log")
    assert sorted(map(str, map(tuple, restored.collect()))) == sorted(map(str, [a, a, a, b, b, c]))
    assert recovery.lost_reports(earlier, restored).count() == 0


@pytest.mark.parametrize("pieces", [1, 3])
def test_each_gift_is_notified_once_whatever_the_batches(spark, scratch, pieces):
    """Made-up reports of one outlet: counts rise, fall and rise again, and one report is resent."""
    quantities = ["1", "2", "-2", "2", "0.5", "0.5", "6", "0", "0.1"]
    rows = [(i, fx.T0 + dt.timedelta(hours=i), None, "North", "dus" if i != 7 else "botol", q, None) for i, q in enumerate(quantities)]
    rows.insert(7, rows[6])
    rules = spark.createDataFrame([("North", 1, "cap", "dus", 2), ("North", 2, "mug", "dus", 9), ("North", 3, "pen", "botol", 1)],
                                  "outlet string, rule_pos int, item string, unit string, threshold long")
    src, out, cp = (os.path.join(scratch, n) for n in ("src", "out", "cp"))
    for k in range(pieces):
        part = rows[len(rows) * k // pieces:len(rows) * (k + 1) // pieces]
        fx.sales_raw(spark, part).write.parquet(os.path.join(src, f"increment={k}"))
        query = live.start_live_reward_notices(live.read_log_stream(spark, src), rules, out, cp)
        query.processAllAvailable()
        query.stop()
    expected, total, most = set(), 0.0, {"cap": 0, "mug": 0}
    for _, at, _, _, unit, quantity, _ in rows:
        total += float(quantity) if unit == "dus" else 0
        for item, n in (("cap", 2), ("mug", 9)):
            if unit == "dus" and total // n > most[item]:
                expected.add(("North", item, int(total // n), int(total // n) - most[item], at))
                most[item] = int(total // n)
    assert fx.rows(live.read_notices(spark, out)) == expected


def test_notices_over_weeks_put_the_reports_in_order_once(spark, scratch):
    """Made-up reports of two outlets over ten weeks, in two batches."""
    rng = random.Random(5)
    rows = [(i, fx.T0 + dt.timedelta(hours=7 * i), None, rng.choice(("North", "East")), rng.choice(("dus", "botol")),
             str(rng.choice((-20, 0.5, 1, 3, 7))), None) for i in range(240)]
    rules = spark.createDataFrame([("North", 1, "cap", "dus", 2), ("North", 2, "pen", "botol", 5), ("East", 1, "cap", "dus", 9)],
                                  "outlet string, rule_pos int, item string, unit string, threshold long")
    src, out, cp = (os.path.join(scratch, n) for n in ("src", "out", "cp"))
    for k, part in enumerate((rows[:130], rows[130:])):
        fx.sales_raw(spark, part).write.parquet(os.path.join(src, f"increment={k}"))
        query = live.start_live_reward_notices(live.read_log_stream(spark, src), rules, out, cp)
        query.processAllAvailable()
        query.stop()
    entries, expected, total, most = rules.collect(), set(), {}, {}
    for _, at, _, outlet, unit, quantity, _ in rows:
        total[outlet, unit] = total.get((outlet, unit), 0) + float(quantity)
        for shop, _, item, counted, n in entries:
            gifts, had = total[outlet, unit] // n if (shop, counted) == (outlet, unit) else 0, most.get((shop, item), 0)
            if gifts > had:
                expected.add((shop, item, int(gifts), int(gifts - had), at))
                most[shop, item] = gifts
    assert fx.rows(live.read_notices(spark, out)) == expected and expected
    clean = cleaning.clean_sales_log(fx.sales_raw(spark, rows))
    weekly = notices.weekly_notices(clean, notices.weekly_amounts(clean), rules, spark.createDataFrame([], notices.SEEN))
    assert fx.exchanges_of(weekly, "seq") == 1
