"""Intake of form submissions into the report logs.

The two forms allow only known outlets, gifts the outlet offers, the units
``botol`` and ``dus`` and whole quantities of at least 1.  Intake applies the
same checks in bulk: each submission gets the first check it fails as
``reject_reason`` (NULL when accepted).  Accepted rows become log rows;
rejected rows go to a quarantine table, so every submission ends up in
exactly one of the two.

The catalogs (known outlets, rates) are joined, not broadcast by force: they
grow with the number of outlets and the planner broadcasts them only while
their measured size is under the threshold.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolens.functions.labels import promo_label, whole_text
from promolens.functions.units import BOTTLE, CARTON, is_whole_at_least, liters_on_submit, report_date

SALES_FORM = "sales"
GIVEAWAY_FORM = "giveaway"


def check_sales_submissions(submissions: DataFrame, known: DataFrame) -> DataFrame:
    """Sales-form submissions with ``reject_reason``: unknown_outlet, bad_unit,
    bad_quantity, in that order, or NULL when accepted."""
    subs = submissions.where(F.col("form") == SALES_FORM)
    flags = known.select("outlet", F.lit(True).alias("_known"))
    joined = subs.join(flags, "outlet", "left")
    reason = (F.when(F.col("_known").isNull(), F.lit("unknown_outlet"))
              .when(~F.coalesce(F.col("unit").isin(BOTTLE, CARTON), F.lit(False)), F.lit("bad_unit"))
              .when(~is_whole_at_least("quantity", 1), F.lit("bad_quantity")))
    return joined.withColumn("reject_reason", reason).drop("_known")


def check_giveaway_submissions(submissions: DataFrame, rates: DataFrame) -> DataFrame:
    """Giveaway-form submissions with ``reject_reason``: unknown_outlet (no
    rate at all for the outlet), unknown_gift, bad_quantity, or NULL.
    Accepted rows carry the pair's ``liters_per_item``."""
    subs = submissions.where(F.col("form") == GIVEAWAY_FORM)
    outlets = rates.select("outlet").distinct().withColumn("_outlet_known", F.lit(True))
    pairs = rates.select("outlet", "merch_type", "liters_per_item")
    joined = subs.join(outlets, "outlet", "left").join(pairs, ["outlet", "merch_type"], "left")
    reason = (F.when(F.col("_outlet_known").isNull(), F.lit("unknown_outlet"))
              .when(F.col("liters_per_item").isNull(), F.lit("unknown_gift"))
              .when(~is_whole_at_least("quantity", 1), F.lit("bad_quantity")))
    return joined.withColumn("reject_reason", reason).drop("_outlet_known")


def accepted_sales(checked: DataFrame, as_of: _dt.date | None = None) -> DataFrame:
    """Log rows of accepted sales submissions:
    ``sub_id, date, outlet, unit, quantity, liters_sold``; a missing date
    becomes the run date ``as_of`` (today by default)."""
    ok = checked.where(F.col("reject_reason").isNull())
    return ok.select("sub_id", report_date("date", as_of).alias("date"), "outlet", "unit", "quantity",
                     liters_on_submit("quantity", "unit").cast("double").alias("liters_sold"))


def accepted_giveaways(checked: DataFrame, as_of: _dt.date | None = None) -> DataFrame:
    """Log rows of accepted giveaway submissions:
    ``sub_id, date, outlet, promo, merch_type, quantity``."""
    ok = checked.where(F.col("reject_reason").isNull())
    return ok.select("sub_id", report_date("date", as_of).alias("date"), "outlet",
                     promo_label("liters_per_item", "merch_type").alias("promo"), "merch_type", "quantity")


def prepare_sales(submissions: DataFrame, known: DataFrame, as_of: _dt.date | None = None) -> DataFrame:
    """Sales submissions that pass the form checks, as sales log rows."""
    return accepted_sales(check_sales_submissions(submissions, known), as_of)


def prepare_giveaways(submissions: DataFrame, rates: DataFrame, as_of: _dt.date | None = None) -> DataFrame:
    """Giveaway submissions that pass the form checks, as giveaway log rows."""
    return accepted_giveaways(check_giveaway_submissions(submissions, rates), as_of)


def rejects(checked: DataFrame) -> DataFrame:
    """Quarantine rows of checked submissions: ``sub_id, form, outlet, reject_reason``."""
    return checked.where(F.col("reject_reason").isNotNull()).select("sub_id", "form", "outlet", "reject_reason")


def submission_rejects(submissions: DataFrame, known: DataFrame, rates: DataFrame) -> DataFrame:
    """Every submission of either form that fails its checks, with the first reason."""
    return rejects(check_sales_submissions(submissions, known)).unionByName(
        rejects(check_giveaway_submissions(submissions, rates)))


def as_log_rows(accepted: DataFrame, submissions: DataFrame) -> DataFrame:
    """Accepted rows of either form in the stored text shape of their log.

    ``seq`` is the submission id and ``received_at`` its send time; the date
    is ``yyyy-MM-dd`` text and the measures are whole-number text.
    """
    sent = submissions.select("sub_id", "received_at")
    return accepted.join(sent, "sub_id", "inner").select(
        F.col("sub_id").alias("seq"), "received_at",
        F.date_format("date", "yyyy-MM-dd").alias("date"),
        *[whole_text(c).alias(c) if c in ("quantity", "liters_sold") else F.col(c)
          for c in accepted.columns if c not in ("sub_id", "date")])


def merge_log(log: DataFrame, new_rows: DataFrame, key: str = "seq") -> DataFrame:
    """Upsert by ``key`` where the stored row wins: the log once per key, plus
    new rows whose key the log lacks.  Merging the same rows again changes
    nothing."""
    base = log.dropDuplicates([key])
    # The anti join needs only the stored keys: the key column alone, made
    # distinct map-side first so that a submission resent many times reaches
    # the shuffle once per task.
    fresh = new_rows.dropDuplicates([key]).join(log.select(key).distinct(), key, "left_anti")
    return base.unionByName(fresh.select(*base.columns))
