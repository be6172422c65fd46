"""Form checks, intake writes and idempotent merges."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from promolens import schemas
from promolens.operators import intake
from promolens.plans.intake import merge_into_table
from promolens.sources.rules import known_outlets
from tests import fixture_data as fx

AS_OF = dt.date(2025, 10, 1)
T = fx.T0
# Made-up submissions: one of each reason, and accepted ones with and without a date.
SUBMISSIONS = [
    (1, T, "sales", dt.date(2025, 5, 1), "North", "dus", None, 2.0),
    (2, T, "sales", None, "North", "botol", None, 3.0),
    (3, T, "sales", None, "north", "botol", None, 3.0),
    (4, T, "sales", None, None, "botol", None, 3.0),
    (5, T, "sales", None, "East", "pack", None, 3.0),
    (6, T, "sales", None, "East", None, None, 3.0),
    (7, T, "sales", None, "East", "dus", None, 2.5),
    (8, T, "sales", None, "East", "dus", None, 0.0),
    (9, T, "sales", None, "East", "dus", None, None),
    (10, T, "sales", None, "East", "dus", None, float("nan")),
    (11, T, "giveaway", None, "Harbor", None, "lamp", 4.0),
    (12, T, "giveaway", None, "Harbor", None, "towel", 4.0),
    (13, T, "giveaway", None, "West", None, "shirt", 4.0),
    (14, T, "giveaway", None, "Mill", None, None, 1.0),
    (15, T, "giveaway", dt.date(2025, 5, 2), "Mill", None, "towel", -1.0),
]


def subs(spark):
    return spark.createDataFrame(SUBMISSIONS, schemas.SUBMISSIONS)


def test_accepted_and_rejected_cover_every_submission(spark):
    known = known_outlets(fx.rule_docs(spark))
    sales_ok = fx.rows(intake.prepare_sales(subs(spark), known, AS_OF))
    assert sales_ok == {(1, dt.date(2025, 5, 1), "North", "dus", 2.0, 12.0), (2, AS_OF, "North", "botol", 3.0, 3.0)}
    gifts_ok = fx.rows(intake.prepare_giveaways(subs(spark), fx.rates(spark), AS_OF))
    assert gifts_ok == {(11, AS_OF, "Harbor", "Buy 5L get 1 lamp", "lamp", 4.0)}
    rejected = {r["sub_id"]: r["reject_reason"]
                for r in intake.submission_rejects(subs(spark), known, fx.rates(spark)).collect()}
    assert rejected == {3: "unknown_outlet", 4: "unknown_outlet", 5: "bad_unit", 6: "bad_unit",
                        7: "bad_quantity", 8: "bad_quantity", 9: "bad_quantity", 10: "bad_quantity",
                        12: "unknown_gift", 13: "unknown_outlet", 14: "unknown_gift", 15: "bad_quantity"}
    assert len(rejected) + len(sales_ok) + len(gifts_ok) == len(SUBMISSIONS)


def test_merge_is_idempotent(spark, scratch):
    target = os.path.join(scratch, "merged")
    s = subs(spark)
    log = fx.sales_raw(spark).unionByName(fx.sales_raw(spark).where("seq = 1"))
    new_rows = intake.as_log_rows(intake.prepare_sales(s, known_outlets(fx.rule_docs(spark)), AS_OF), s)
    merge_into_table(spark, target, new_rows, log)
    first = sorted(map(tuple, spark.read.parquet(target).collect()), key=repr)
    merge_into_table(spark, target, new_rows, log)
    second = sorted(map(tuple, spark.read.parquet(target).collect()), key=repr)
    # Submissions 1 and 2 share their id with stored rows, so the stored rows win.
    assert first == second and len(first) == 10
    kept = {r["seq"]: (r["date"], r["unit"], r["quantity"]) for r in spark.read.parquet(target).collect()}
    assert kept[2] == ("2025-05-03", "dus", "2")


def test_merge_adds_new_ids_as_text(spark, scratch):
    target = os.path.join(scratch, "merged")
    s = subs(spark).withColumn("sub_id", F.col("sub_id") + 1000)
    new_rows = intake.as_log_rows(intake.prepare_sales(s, known_outlets(fx.rule_docs(spark)), AS_OF), s)
    merge_into_table(spark, target, new_rows, fx.sales_raw(spark))
    merge_into_table(spark, target, new_rows, fx.sales_raw(spark))
    added = {r["seq"]: (r["date"], r["quantity"], r["liters_sold"])
             for r in spark.read.parquet(target).where("seq > 1000").collect()}
    assert added == {1001: ("2025-05-01", "2", "12"), 1002: ("2025-10-01", "3", "3")}
