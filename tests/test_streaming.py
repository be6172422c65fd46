"""Streams give the batch result after several increments and a restart."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from promolens import schemas
from promolens.operators import cleaning, giveaways, quality, rewards, sales
from promolens.sources.rules import known_outlets, load_rules
from promolens.sources.versions import VersionedTable
from promolens.streaming import live
from tests import fixture_data as fx


def _rows_with_arrival(spark):
    # Each fixture row arrives a day after the previous one; row 3 is resent.
    rows = [r[:1] + (fx.T0 + dt.timedelta(days=i),) + r[2:] for i, r in enumerate(fx.SALES_ROWS)]
    rows.append(rows[2])
    return fx.sales_raw(spark, rows)


def _replay(spark, scratch, rows, start, pieces=3):
    src = os.path.join(scratch, "src")
    days = sorted({r["received_at"] for r in rows.select("received_at").collect()})
    cut = [days[len(days) * i // pieces] for i in range(1, pieces)]
    bounds = [None, *cut, None]
    running = None
    for i in range(pieces):
        cond = F.lit(True)
        if bounds[i] is not None:
            cond &= F.col("received_at") >= F.lit(bounds[i])
        if bounds[i + 1] is not None:
            cond &= F.col("received_at") < F.lit(bounds[i + 1])
        rows.where(cond).write.parquet(os.path.join(src, f"increment={i}"))
        if running is None:
            running = start(src)
        for q in running:
            q.processAllAvailable()
        if i == 0:
            for q in running:
                q.stop()
            running = start(src)
    for q in running:
        q.processAllAvailable()
        q.stop()


def test_live_sales_and_ledger_equal_batch(spark, scratch):
    rows = _rows_with_arrival(spark)
    rules = load_rules(fx.rule_docs(spark))
    out_s, out_l = os.path.join(scratch, "sales"), os.path.join(scratch, "ledger")

    def start(src):
        stream = live.read_log_stream(spark, src, schemas.SALES_REPORTS)
        return (live.start_live_sales(stream, out_s, os.path.join(scratch, "cp_s")),
                live.start_live_ledger(stream, rules, out_l, os.path.join(scratch, "cp_l")))

    _replay(spark, scratch, rows, start)
    clean = cleaning.clean_sales_log(rows)
    assert fx.rows(live.read_published(spark, f"{out_s}/sales")) == fx.rows(sales.sales_summary(clean))
    assert fx.rows(live.read_published(spark, f"{out_l}/ledger")) == fx.rows(rewards.merchandise_ledger(clean, rules))


def test_live_rewards_keep_only_the_totals_that_rules_count(spark, scratch):
    rows, rules = _rows_with_arrival(spark), load_rules(fx.rule_docs(spark))
    out = os.path.join(scratch, "rewards")
    _replay(spark, scratch, rows, lambda src: (live.start_live_rewards(
        live.read_log_stream(spark, src, schemas.SALES_REPORTS), rules, out, os.path.join(scratch, "cp")),))
    assert fx.rows(live.read_published(spark, f"{out}/rewards")) == fx.rows(rewards.rewards(cleaning.clean_sales_log(rows), rules))
    assert live.read_published(spark, f"{out}/totals").columns == ["outlet", "bottles", "cartons"]


def test_live_quality_counts_equal_batch(spark, scratch):
    rows = _rows_with_arrival(spark)
    known = known_outlets(fx.rule_docs(spark))
    out = os.path.join(scratch, "q")

    def start(src):
        stream = live.read_log_stream(spark, src, schemas.SALES_REPORTS)
        return (live.start_live_quality_counts(stream, out, os.path.join(scratch, "cp_q")),)

    _replay(spark, scratch, rows, start)
    got = fx.rows(live.quality_counts_table(spark, out, known))
    assert got == fx.rows(quality.data_quality_report(rows, known))
    assert ("resent", 1) in got


def test_live_giveaway_stock_equals_batch(spark, scratch):
    rows = fx.giveaways_raw(spark)
    rows = spark.createDataFrame([r[:1] + (fx.T0 + dt.timedelta(days=i),) + r[2:]
                                  for i, r in enumerate(fx.GIVEAWAY_ROWS)], schemas.GIVEAWAY_REPORTS)
    out = os.path.join(scratch, "stock")

    def start(src):
        stream = live.read_log_stream(spark, src, schemas.GIVEAWAY_REPORTS)
        return (live.start_live_giveaway_stock(stream, fx.stock(spark), out, os.path.join(scratch, "cp")),)

    _replay(spark, scratch, rows, start, pieces=2)
    expected = giveaways.giveaway_stock(cleaning.clean_giveaway_log(rows), fx.stock(spark))
    assert fx.rows(live.read_published(spark, f"{out}/stock")) == fx.rows(expected)


def test_ingest_exactly_once_after_restart(spark, scratch):
    from tests.test_intake import AS_OF, SUBMISSIONS
    rows = spark.createDataFrame([r[:1] + (fx.T0 + dt.timedelta(hours=i),) + r[2:] for i, r in enumerate(SUBMISSIONS)],
                                 schemas.SUBMISSIONS)
    known = known_outlets(fx.rule_docs(spark))
    acc, quar = os.path.join(scratch, "acc"), os.path.join(scratch, "quar")

    def start(src):
        stream = live.read_log_stream(spark, src, schemas.SUBMISSIONS)
        return (live.start_ingest(stream, known, acc, quar, os.path.join(scratch, "cp"), AS_OF),)

    _replay(spark, scratch, rows, start)
    from promolens.operators import intake
    got = live.read_ingested(spark, acc)
    assert got.count() == got.select("sub_id").distinct().count()
    assert fx.rows(got) == fx.rows(intake.prepare_sales(rows, known, AS_OF))
    assert spark.read.parquet(quar).count() == 8


def test_live_estimated_sales_stops_on_unrated_gift(spark, scratch):
    import pytest
    from pyspark.errors import StreamingQueryException

    rows = spark.createDataFrame([r[:1] + (fx.T0 + dt.timedelta(days=i),) + r[2:]
                                  for i, r in enumerate(fx.GIVEAWAY_ROWS)], schemas.GIVEAWAY_REPORTS)
    src = os.path.join(scratch, "src")
    rows.write.parquet(os.path.join(src, "increment=0"))
    rates = fx.rates(spark).where("merch_type <> 'lamp'")
    stream = live.read_log_stream(spark, src, schemas.GIVEAWAY_REPORTS)
    q = live.start_live_estimated_sales(stream, rates, os.path.join(scratch, "out"), os.path.join(scratch, "cp"))
    with pytest.raises(StreamingQueryException, match="rate"):
        q.processAllAvailable()
    q.stop()


def test_one_stream_feeds_sales_ledger_and_rewards(spark, scratch):
    rows = _rows_with_arrival(spark)
    rules = load_rules(fx.rule_docs(spark))
    out = os.path.join(scratch, "tables")

    def start(src):
        stream = live.read_log_stream(spark, src, schemas.SALES_REPORTS)
        return (live.start_live_sales_tables(stream, rules, out, os.path.join(scratch, "cp")),)

    _replay(spark, scratch, rows, start)
    clean = cleaning.clean_sales_log(rows)
    assert fx.rows(live.read_published(spark, f"{out}/sales")) == fx.rows(sales.sales_summary(clean))
    assert fx.rows(live.read_published(spark, f"{out}/ledger")) == fx.rows(rewards.merchandise_ledger(clean, rules))
    assert fx.rows(live.read_published(spark, f"{out}/rewards")) == fx.rows(rewards.rewards(clean, rules))


def test_live_estimated_sales_equals_batch(spark, scratch):
    rows = spark.createDataFrame([r[:1] + (fx.T0 + dt.timedelta(days=i),) + r[2:]
                                  for i, r in enumerate(fx.GIVEAWAY_ROWS)], schemas.GIVEAWAY_REPORTS)
    out = os.path.join(scratch, "est")

    def start(src):
        stream = live.read_log_stream(spark, src, schemas.GIVEAWAY_REPORTS)
        return (live.start_live_estimated_sales(stream, fx.rates(spark), out, os.path.join(scratch, "cp")),)

    _replay(spark, scratch, rows, start, pieces=2)
    expected = giveaways.estimated_sales(cleaning.clean_giveaway_log(rows), fx.rates(spark))
    assert fx.rows(live.read_published(spark, f"{out}/estimates")) == fx.rows(expected) == {("Harbor", 46.0), ("Mill", 77.0)}


def test_resent_copy_in_a_later_batch_counts_once_as_resent(spark, scratch):
    rows = _rows_with_arrival(spark).where("seq <> 3")
    copy = _rows_with_arrival(spark).where("seq = 3").limit(1)
    known = known_outlets(fx.rule_docs(spark))
    src, out = os.path.join(scratch, "src"), os.path.join(scratch, "q")
    rows.unionByName(copy).write.parquet(os.path.join(src, "increment=0"))
    stream = live.read_log_stream(spark, src, schemas.SALES_REPORTS)
    query = live.start_live_quality_counts(stream, out, os.path.join(scratch, "cp"))
    query.processAllAvailable()
    copy.write.parquet(os.path.join(src, "increment=1"))
    query.processAllAvailable()
    query.stop()
    got = dict(fx.rows(live.quality_counts_table(spark, out, known)))
    assert got["resent"] == 1 and got["total"] == 11


def test_changed_rules_apply_on_restart_without_a_new_report(spark, scratch):
    src, out, cp = (os.path.join(scratch, n) for n in ("src", "out", "cp"))
    rows, rules = _rows_with_arrival(spark), load_rules(fx.rule_docs(spark))
    rows.write.parquet(os.path.join(src, "increment=0"))
    for current in (rules, rules.withColumn("threshold", F.col("threshold") * 2), rules.where("false")):
        query = live.start_live_ledger(live.read_log_stream(spark, src), current, out, cp)
        query.processAllAvailable()
        query.stop()
        expected = fx.rows(rewards.merchandise_ledger(cleaning.clean_sales_log(rows), current))
        assert fx.rows(live.read_published(spark, f"{out}/ledger")) == expected


def test_a_small_batch_writes_the_outlets_it_changed(spark, scratch):
    """Made-up reports: forty outlets first, then one of them and a new one."""
    src, out, cp = (os.path.join(scratch, n) for n in ("src", "out", "cp"))
    report = "2025-05-01", "botol", "2", "2"
    first = [(i, fx.T0, report[0], f"shop{i}", *report[1:]) for i in range(40)]
    second = [(50, fx.T0, report[0], "shop3", *report[1:]), (51, fx.T0, report[0], "new shop", *report[1:])]
    os.makedirs(src)
    query = live.start_live_sales(live.read_log_stream(spark, src), out, cp)
    table = VersionedTable(spark, f"{out}/sales", ["outlet"])
    fx.sales_raw(spark, first).write.parquet(os.path.join(src, "increment=0"))
    query.processAllAvailable()
    seen = table.read()  # a reader that is still at work while the next version comes
    fx.sales_raw(spark, second).write.parquet(os.path.join(src, "increment=1"))
    query.processAllAvailable()
    query.stop()
    assert fx.rows(seen) == {(f"shop{i}", 2.0) for i in range(40)}
    assert fx.rows(table.read()) == {(f"shop{i}", 2.0 if i != 3 else 4.0) for i in range(40)} | {("new shop", 2.0)}
    changes = table.state()["changes"]
    assert {r["outlet"] for r in spark.read.parquet(*changes).collect()} == {"shop3", "new shop"}
