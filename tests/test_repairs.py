"""Results that must not depend on file dates, number types, row order or repeats."""

from __future__ import annotations

import datetime as dt
import os
import time

import pytest

from promolens import schemas
from promolens.operators import cleaning, giveaways, rewards, sales
from promolens.plans import intake
from promolens.streaming import live
from tests import fixture_data as fx


def test_a_file_much_older_than_the_newest_counts(spark, scratch):
    src, out, cp = (os.path.join(scratch, x) for x in ("src", "out", "cp"))
    rows = fx.sales_raw(spark)
    for part, where in enumerate(("seq <= 3", "seq = 4")):
        rows.where(where).coalesce(1).write.parquet(os.path.join(src, f"increment={part}"))
        if part:  # a file dated nine days before the newest lands after the first batch
            folder, old = os.path.join(src, f"increment={part}"), time.time() - 9 * 86400
            for name in os.listdir(folder):
                os.utime(os.path.join(folder, name), (old, old))
        query = live.start_live_sales(live.read_log_stream(spark, src), out, cp)
        query.processAllAvailable()
        query.stop()
    assert fx.rows(live.read_published(spark, f"{out}/sales")) == {("North", 31.0), ("East", 120.0)}


def test_numeric_measures_are_kept_whatever_their_size(spark):
    rows = [("North", "botol", 12_000_000.0, 3), ("North", "botol", float("nan"), 4), ("East", "dus", None, 5)]
    log = spark.createDataFrame([(None, *r) for r in rows], "date string, outlet string, unit string, quantity double, liters_sold int")
    got = cleaning.clean_sales_log(log).select("outlet", "quantity", "liters_sold")
    assert fx.rows(got) == {("North", 12_000_000.0, 3.0)}


@pytest.mark.parametrize("tasks", [1, 4])
def test_tenths_add_up_to_whole_gifts(spark, tasks):
    rows = [(i, fx.T0, "2025-05-01", "North", "botol", "0.1", "0.1") for i in range(30)]
    clean = cleaning.clean_sales_log(fx.sales_raw(spark, rows).repartition(tasks))
    rules = spark.createDataFrame([("North", 1, "shirt", "botol", 3)], "outlet string, rule_pos int, item string, unit string, threshold long")
    assert fx.rows(rewards.rewards(clean, rules)) == {("North", "shirt", 1)}
    assert fx.rows(sales.sales_summary(clean)) == {("North", 3.0)}


def test_errors_name_every_problem(spark):
    rows = [(i, fx.T0, "2025-05-01", f"shop{i:02d}", "botol", "1", "1") for i in range(66)]
    known = spark.createDataFrame([("other",)], "outlet string")
    with pytest.raises(rewards.UnknownOutletError) as err:
        rewards.check_known_outlets(cleaning.clean_sales_log(fx.sales_raw(spark, rows)), known)
    assert all(f"shop{i:02d}" in str(err.value) for i in range(66))


def test_long_problem_lists_are_written_to_a_table(spark):
    from promolens.sources.sinks import listed_problems
    text = listed_problems(spark.range(30), "numbers", named=5)
    assert "30 in all" in text and spark.read.parquet(text.rsplit(" ", 1)[1]).count() == 30


def test_intake_of_two_batches_keeps_all_and_repeats_nothing(spark, scratch):
    from tests.test_intake import SUBMISSIONS
    folders = [os.path.join(scratch, n) for n in ("first", "second")]
    for folder, part in zip(folders, (SUBMISSIONS[:7], SUBMISSIONS[7:])):
        moved = [(r[0], *r[1:]) for r in part] + ([(99, fx.T0, "sales", None, "East", "dus", None, 1.0)] if part[0][0] > 1 else [])
        spark.createDataFrame(moved, schemas.SUBMISSIONS).write.parquet(os.path.join(folder, "submissions.parquet"))
        fx.rule_docs(spark).write.parquet(os.path.join(folder, "rule_docs.parquet"))
    out = os.path.join(scratch, "out")
    for folder in (*folders, *folders):
        log = intake.prepare_sales(spark, folder, out=out)
    assert sorted(r["sub_id"] for r in log.collect()) == [1, 2, 99]
    assert sorted(r["sub_id"] for r in spark.read.parquet(f"{out}/quarantine").collect()) == list(range(3, 11))


def test_merge_catches_up_with_a_log_that_has_grown(spark, scratch):
    target, log = os.path.join(scratch, "merged"), fx.sales_raw(spark)
    none = log.where("false")
    intake.merge_into_table(spark, target, none, log.where("seq <= 4"))
    intake.merge_into_table(spark, target, none, log)
    assert sorted(r["seq"] for r in spark.read.parquet(target).collect()) == list(range(1, 11))


def test_weeks_start_on_monday_across_a_new_year(spark):
    rows = [(1, fx.T0, "2025-01-01", "North", "botol", "2", "2"), (2, fx.T0, "2024-12-30", "North", "botol", "1", "1"),
            (3, fx.T0, "2025-01-06", "North", "botol", "4", None), (4, fx.T0, None, "North", "botol", "4", "4"),
            (5, fx.T0, "2025-01-06", None, "botol", "4", "4")]
    got = sales.weekly_sales(cleaning.clean_sales_log(fx.sales_raw(spark, rows)))
    assert fx.rows(got) == {("North", dt.date(2024, 12, 30), 3.0), ("North", dt.date(2025, 1, 6), 0.0)}


def test_estimate_prices_totals_of_all_reports(spark):
    clean = cleaning.clean_giveaway_log(fx.giveaways_raw(spark))
    assert fx.rows(giveaways.used_by_pair(clean)) == {("Harbor", "umbrella", 9.0, 2), ("Harbor", "lamp", 2.0, 1), ("Mill", "towel", 11.0, 1)}
