"""Properties of the reward operators over generated logs."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from promolens.operators import cleaning, rewards
from promolens.sources.rules import known_outlets, load_rules
from tests import fixture_data as fx

OUTLETS = ["North", "East", "South"]
UNITS = ["botol", "dus", "pack"]

report = st.tuples(st.sampled_from(OUTLETS), st.sampled_from(UNITS), st.integers(min_value=0, max_value=40))


def _raw(spark, reports):
    rows = [(i, fx.T0, "2025-05-01", o, u, str(q), str(q * (6 if u == "dus" else 1)))
            for i, (o, u, q) in enumerate(reports)]
    return fx.sales_raw(spark, rows)


def _split(reports):
    """Each report of an even quantity split into two halves."""
    out = []
    for o, u, q in reports:
        out.extend([(o, u, q // 2), (o, u, q - q // 2)] if q % 2 == 0 and q else [(o, u, q)])
    return out


SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(report, min_size=1, max_size=25))
def test_order_and_splitting_do_not_change_rewards(spark, reports):
    rules = load_rules(fx.rule_docs(spark))
    base = fx.rows(rewards.rewards(cleaning.clean_sales_log(_raw(spark, reports)), rules))
    reordered = fx.rows(rewards.rewards(cleaning.clean_sales_log(_raw(spark, reports[::-1])), rules))
    split = fx.rows(rewards.rewards(cleaning.clean_sales_log(_raw(spark, _split(reports))), rules))
    assert base == reordered == split


@SETTINGS
@given(st.lists(report, min_size=1, max_size=25))
def test_ledger_used_plus_remaining_is_procured(spark, reports):
    ledger = rewards.merchandise_ledger(cleaning.clean_sales_log(_raw(spark, reports)),
                                        load_rules(fx.rule_docs(spark)), procured=50)
    for r in ledger.collect():
        assert r["used"] + r["remaining"] == 50 and r["used"] > 0


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(OUTLETS), st.sampled_from(["botol", "dus"]),
                          st.integers(min_value=0, max_value=40)), min_size=1, max_size=25))
def test_strict_equals_lenient_for_known_outlets_and_units(spark, reports):
    docs = fx.rule_docs(spark)
    clean = cleaning.clean_sales_log(_raw(spark, reports))
    known_units = load_rules(docs).where("unit in ('botol', 'dus')")
    strict = fx.rows(rewards.rewards_strict(clean, known_units, known_outlets(docs)))
    assert strict == fx.rows(rewards.rewards(clean, known_units))


def test_backdated_counts(spark):
    t = dt.datetime(2025, 6, 20, 12, 0)
    rows = [(1, t, "2025-06-01", "North", "botol", "1", "1"), (2, t, "2025-06-19", "North", "botol", "1", "1"),
            (3, t, "2025-06-25", "North", "botol", "1", "1"), (4, t, "2025-06-19", "East", "botol", "1", "1"),
            (5, t, "junk", "West", "botol", "1", "1")]
    from promolens.operators import quality
    got = fx.rows(quality.backdated_reports(cleaning.clean_sales_log(fx.sales_raw(spark, rows))))
    assert got == {("North", 1, 1, 19)}


def _py_measure(text):
    import re
    if text is None:
        return None
    t = text.strip(" \t")
    return float(t) if re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", t) else None


field = st.one_of(st.none(), st.sampled_from(["3", " 7", "2.5", "-4", "0", "3d", "n/a", "", "1e2", "NaN", "１"]))
raw_row = st.tuples(st.one_of(st.none(), st.sampled_from(["2025-05-01", "01/05/2025", "junk"])),
                    st.one_of(st.none(), st.sampled_from(OUTLETS)), st.one_of(st.none(), st.sampled_from(UNITS)),
                    field, field)


@SETTINGS
@given(st.lists(raw_row, min_size=1, max_size=30))
def test_cleaning_policies_match_a_plain_statement(spark, rows):
    raw = fx.sales_raw(spark, [(i, fx.T0, *r) for i, r in enumerate(rows)])
    for require in (cleaning.REQUIRE_QUANTITY, cleaning.REQUIRE_BOTH, cleaning.REQUIRE_NONE):
        expected = set()
        for i, (d, o, u, q, l) in enumerate(rows):
            if all(v is None for v in (d, o, u, q, l)):
                continue
            pq, pl = _py_measure(q), _py_measure(l)
            if ("quantity" in require and pq is None) or ("liters_sold" in require and pl is None):
                continue
            expected.add((i, o, u, pq, pl))
        got = {(r["seq"], r["outlet"], r["unit"], r["quantity"], r["liters_sold"])
               for r in cleaning.clean_sales_log(raw, require).collect()}
        assert got == expected


@SETTINGS
@given(st.lists(st.integers(min_value=1, max_value=12), min_size=1, max_size=20),
       st.lists(st.integers(min_value=1, max_value=18), min_size=0, max_size=10))
def test_merge_keeps_one_row_per_id_and_is_idempotent(spark, log_ids, new_ids):
    import tempfile

    from pyspark.sql import functions as F

    from promolens.operators import intake
    from promolens.plans.intake import merge_into_table
    log = fx.sales_raw(spark, [(i, fx.T0, "2025-05-01", "North", "botol", "1", "1") for i in log_ids])
    new = fx.sales_raw(spark, [(i, fx.T0, "2025-06-01", "East", "dus", "2", "12") for i in new_ids])
    target = tempfile.mkdtemp(prefix="promolens-merge-") + "/t"
    merge_into_table(spark, target, new, log)
    first = sorted(map(tuple, spark.read.parquet(target).collect()))
    merge_into_table(spark, target, new, log)
    second = sorted(map(tuple, spark.read.parquet(target).collect()))
    assert first == second
    assert sorted(r[0] for r in first) == sorted(set(log_ids) | set(new_ids))
    stored = {r[0]: r[3] for r in first}
    assert all(stored[i] == "North" for i in log_ids)
    assert intake.merge_log(log, new).select(F.countDistinct("seq")).first()[0] == len(first)
