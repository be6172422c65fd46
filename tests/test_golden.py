"""Hand-worked results on the small fixture, one per variant and policy."""

from __future__ import annotations

import datetime as dt

import pytest

from promolens.operators import cleaning, giveaways, quality, rewards, sales
from promolens.sources.rules import known_outlets, load_rule_lists, load_rules
from tests import fixture_data as fx

D = dt.date


@pytest.fixture(scope="module")
def raw(spark):
    return fx.sales_raw(spark)


@pytest.fixture(scope="module")
def clean(raw):
    return cleaning.clean_sales_log(raw)


@pytest.fixture(scope="module")
def rules(spark):
    return load_rules(fx.rule_docs(spark))


@pytest.fixture(scope="module")
def list_rules(spark):
    return load_rule_lists(fx.rule_lists(spark))


def seqs(df):
    return sorted(r["seq"] for r in df.select("seq").collect())


def test_cleaning_policies(raw):
    assert seqs(cleaning.clean_sales_log(raw)) == [1, 2, 3, 4, 5, 8, 9, 10]
    assert seqs(cleaning.clean_sales_log(raw, cleaning.REQUIRE_BOTH)) == [1, 2, 3, 4, 8, 9, 10]
    assert seqs(cleaning.clean_sales_log(raw, cleaning.REQUIRE_NONE)) == [1, 2, 3, 4, 5, 6, 8, 9, 10]


def test_clean_types(clean):
    assert [f.dataType.simpleString() for f in clean.schema.fields] == [
        "bigint", "timestamp", "date", "string", "string", "double", "double"]


def test_sales_summary_policies(spark, raw, clean):
    assert fx.rows(sales.sales_summary(clean)) == {("East", 120.0), ("North", 44.0), ("West", 2.75)}
    lenient = cleaning.clean_sales_log(raw, cleaning.REQUIRE_NONE)
    assert fx.rows(sales.sales_summary(lenient)) == {("East", 127.0), ("North", 44.0), ("West", 2.75)}
    derived = cleaning.clean_sales_log(raw.drop("liters_sold"))
    assert fx.rows(sales.sales_summary(derived)) == {("East", 126.0), ("North", 44.0), ("West", 2.75)}


def test_summary_whole_with_baseline(spark, clean):
    got = fx.rows(sales.sales_summary_with_baseline(clean, fx.baselines(spark), whole_liters=True))
    assert got == {("East", None, 120, None), ("North", 40, 44, "10%"), ("West", None, 2, None)}


def test_unit_totals(clean):
    got = fx.rows(sales.unit_totals(clean))
    assert got == {("East", 120.0, 1.0, 126.0, D(2025, 5, 5)), ("North", 7.0, 4.0, 31.0, D(2025, 5, 7)),
                   ("West", 2.75, 0.0, 2.75, D(2025, 5, 6))}


def test_volume_summary(clean):
    assert fx.rows(sales.volume_summary(clean)) == {("East", 121.0, 120.0), ("North", 24.0, 44.0),
                                                    ("West", 2.75, 2.75)}


def test_rewards_zero_for_unknown_unit(clean, rules):
    assert fx.rows(rewards.rewards(clean, rules)) == {
        ("North", "shirt", 1), ("North", "cloth", 3), ("North", "sticker", 0),
        ("East", "shirt", 1), ("East", "cap", 0), ("East", "keyring", 120)}


def test_rewards_strict_fails_on_outlet_without_rules(spark, clean, rules):
    with pytest.raises(rewards.UnknownOutletError):
        rewards.rewards_strict(clean, rules, known_outlets(fx.rule_docs(spark)))


def test_rewards_strict_on_known_outlets(spark, raw, rules):
    known_only = cleaning.clean_sales_log(raw.where("seq not in (8, 10)"))
    got = fx.rows(rewards.rewards_strict(known_only, rules, known_outlets(fx.rule_docs(spark))))
    assert got == {("North", "shirt", 1), ("North", "cloth", 3), ("North", "sticker", 1),
                   ("East", "shirt", 1), ("East", "cap", 0), ("East", "keyring", 120)}


def test_merchandise_ledger(clean, rules):
    got = fx.rows(rewards.merchandise_ledger(clean, rules))
    assert got == {("North", "shirt", 50, 1, 49, D(2025, 5, 7)), ("North", "cloth", 50, 3, 47, D(2025, 5, 7)),
                   ("North", "sticker", 50, 2, 48, D(2025, 5, 7)), ("East", "shirt", 50, 1, 49, D(2025, 5, 5)),
                   ("East", "keyring", 50, 120, -70, D(2025, 5, 5))}


def test_ledger_empty_when_nothing_earned(spark, rules):
    nothing = cleaning.clean_sales_log(fx.sales_raw(spark, [fx.SALES_ROWS[6]]))
    ledger = rewards.merchandise_ledger(nothing, rules)
    assert ledger.count() == 0
    assert ledger.columns == ["outlet", "item", "procured", "used", "remaining", "last_date"]


def test_rewards_wide_lenient(raw):
    lenient = cleaning.clean_sales_log(raw, cleaning.REQUIRE_NONE)
    assert fx.rows(rewards.rewards_wide(lenient)) == {("North", 1, 3), ("East", 0, 60), ("West", 0, 1),
                                                      (None, 0, 0)}


def test_rewards_stacked(clean, list_rules):
    assert fx.rows(rewards.rewards_stacked(clean, list_rules)) == {
        ("North", "shirt", 3), ("North", "cloth", 3), ("North", "sticker", 3),
        ("East", "shirt", 1), ("East", "keyring", 120)}


def test_rewards_snapshot(clean, list_rules):
    as_of = D(2025, 10, 1)
    got = fx.rows(rewards.rewards_snapshot(clean, list_rules, as_of))
    assert got == {(as_of, "North", 1, "shirt", 1), (as_of, "North", 4, "shirt", 2), (as_of, "North", 2, "cloth", 3),
                   (as_of, "East", 1, "shirt", 1), (as_of, "East", 3, "keyring", 120)}


def test_rewards_in_report_order(clean, rules):
    got = [tuple(r) for r in rewards.rewards_in_report_order(clean, rules).collect()]
    assert [(r[0], r[1]) for r in got] == [("North", "shirt"), ("North", "cloth"), ("North", "sticker"),
                                           ("East", "shirt"), ("East", "cap"), ("East", "keyring")]


def test_silent_outlets(spark, clean, rules):
    assert fx.rows(rewards.silent_outlets(clean, known_outlets(fx.rule_docs(spark)), rules)) == {("South", 1)}


def test_estimated_sales_and_stock(spark):
    g = cleaning.clean_giveaway_log(fx.giveaways_raw(spark))
    assert fx.rows(giveaways.estimated_sales(g, fx.rates(spark))) == {("Harbor", 46.0), ("Mill", 77.0)}
    got = fx.rows(giveaways.giveaway_stock(g, fx.stock(spark)))
    assert got == {("Harbor", "umbrella", 24, 9.0, 15.0, "umbrella: 15 remaining (used 9 of 24)"),
                   ("Mill", "towel", 8, 11.0, -3.0, "towel: -3 remaining (used 11 of 8)"),
                   ("Ridge", "lamp", 15, 0.0, 15.0, "lamp: 15 remaining (used 0 of 15)")}


def test_unrated_giveaway_fails(spark):
    g = cleaning.clean_giveaway_log(fx.giveaways_raw(spark))
    rates = fx.rates(spark).where("merch_type <> 'lamp'")
    with pytest.raises(giveaways.UnratedGiveawayError, match="lamp"):
        giveaways.estimated_sales(g, rates)
    assert fx.rows(giveaways.unrated_giveaways(g, rates)) == {("Harbor", "lamp", 1)}


def test_quality_report(spark, raw):
    got = dict(fx.rows(quality.data_quality_report(raw, known_outlets(fx.rule_docs(spark)))))
    assert got == {"total": 10, "blank": 1, "bad_quantity": 1, "bad_liters": 1, "bad_date": 0,
                   "null_outlet": 1, "unknown_outlet": 1, "odd_unit": 1, "resent": 0}


def test_series_order_and_labels(clean):
    got = [tuple(r) for r in sales.sales_series(sales.sales_summary(clean)).collect()]
    assert got == [("East", 120.0, "120 L"), ("North", 44.0, "44 L"), ("West", 2.75, "2 L")]


def test_positional_baseline_differs_from_keyed(spark, clean):
    got = {r["outlet"]: (r["history_avg"], r["baseline_outlet"])
           for r in sales.attach_by_position(sales.sales_summary(clean), fx.baselines(spark)).collect()}
    assert got == {"East": (40, "North"), "North": (90, "South"), "West": (None, None)}


def test_top_outlets(clean):
    got = [tuple(r) for r in sales.top_outlets(sales.sales_summary(clean), 2).collect()]
    assert got == [(1, "East", 120.0), (2, "North", 44.0)]


def test_position_numbering_equals_global_row_number(spark, sf_small):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from promolens.plans.common import clean_sales
    summary = sales.sales_summary(clean_sales(spark, sf_small))
    got = {(r["outlet"], r["position"]) for r in sales.with_position(summary, ["outlet"]).collect()}
    brute = {(r["outlet"], r["position"]) for r in
             summary.select("outlet", F.row_number().over(Window.orderBy("outlet")).alias("position")).collect()}
    assert got == brute and len(got) == summary.count()


def test_position_numbering_across_many_tasks(spark):
    from pyspark.sql import functions as F

    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    try:
        df = spark.range(0, 5000).select(F.format_string("o%05d", (F.col("id") * 7919) % 5000).alias("outlet"))
        got = [(r["outlet"], r["position"]) for r in sales.with_position(df, ["outlet"]).collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert sorted(got) == [(f"o{i:05d}", i + 1) for i in range(5000)]


def test_low_stock(spark):
    from promolens.operators import giveaways as gv
    g = cleaning.clean_giveaway_log(fx.giveaways_raw(spark))
    got = fx.rows(gv.low_stock(gv.giveaway_stock(g, fx.stock(spark)), 0.2))
    assert got == {("Mill", "towel", 8, 11.0, -3.0, -3.0 / 8)}
