"""Notices of newly earned gifts, report by report.

A notice is due when a report lifts an outlet's count of a gift above every
earlier count.  Between batches only one row is kept for each outlet: what it
has sold so far and the highest count of each gift.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from promolens.functions.units import BOTTLE, CARTON, floor_div
from promolens.operators.running import week_of

AMOUNT = "decimal(28,4)"  # quantities add up as exact decimals
SEEN = f"outlet string, bottles {AMOUNT}, cartons {AMOUNT}, most map<string,bigint>"


def _amounts(clean: DataFrame) -> DataFrame:
    """Reports that count toward gifts, with their quantity as a decimal."""
    return clean.where(F.col("outlet").isNotNull() & F.col("unit").isin(BOTTLE, CARTON)).select(
        "outlet", "unit", "received_at", "seq", F.col("quantity").cast(AMOUNT).alias("quantity"))


WEEK = ["outlet", "unit", "week"]


def weekly_amounts(clean: DataFrame) -> DataFrame:
    """What each outlet sold in a week and unit: ``outlet, unit, week, quantity``."""
    return _amounts(clean).groupBy("outlet", "unit", week_of("received_at").alias("week")).agg(F.sum("quantity").cast(AMOUNT).alias("quantity"))


def weekly_notices(clean: DataFrame, weeks: DataFrame, rules: DataFrame, seen: DataFrame) -> DataFrame:
    """One row for each report and gift that sets a new highest count within its week:
    ``outlet, item, week, total_gifts, most, earned_at``.

    Reports count in order of arrival, then of ``seq``.  They are added up
    within a week of their outlet, and earlier ``weeks`` from one row each, so
    that a busy outlet is spread over its weeks.  ``most`` is the highest count
    before the batch and earlier in the week.
    """
    earlier = Window.partitionBy("outlet", "unit").orderBy("week").rowsBetween(Window.unboundedPreceding, -1)
    had = F.when(F.col("unit") == BOTTLE, F.col("bottles")).otherwise(F.col("cartons"))
    starts = weeks.select(*WEEK, F.coalesce(F.sum("quantity").over(earlier), F.lit(0)).alias("start"))
    starts = (starts.join(rules.select("outlet", "unit", "item", "threshold"), ["outlet", "unit"]).join(seen, "outlet", "left")
              .select(*WEEK, "item", "threshold", (F.col("start") + F.coalesce(had, F.lit(0))).alias("start"),
                      F.greatest(F.element_at("most", F.col("item")), F.lit(0)).alias("known")))

    def gifts(sold: str):
        return floor_div((F.col("start") + F.col(sold)).cast("double"), "threshold")

    order = Window.partitionBy(*WEEK).orderBy("received_at", "seq")
    reports = (_amounts(clean).withColumn("week", week_of("received_at"))
               .withColumn("sold", F.sum("quantity").over(order.rowsBetween(Window.unboundedPreceding, 0)))
               .withColumn("high", F.max("sold").over(order.rowsBetween(Window.unboundedPreceding, -1))))
    return (reports.join(starts, WEEK)
            .select("outlet", "item", "week", gifts("sold").alias("total_gifts"), F.greatest("known", gifts("high")).alias("most"),
                    F.col("received_at").alias("earned_at"))
            .where(F.col("total_gifts") > F.col("most")))


def new_notices(weekly: DataFrame) -> DataFrame:
    """The rows of ``weekly_notices`` that no earlier week had reached:
    ``outlet, item, total_gifts, new_gifts, earned_at``."""
    earlier = Window.partitionBy("outlet", "item").orderBy("week").rowsBetween(Window.unboundedPreceding, -1)
    best = weekly.groupBy("outlet", "item", "week").agg(F.max("total_gifts").alias("best"))
    best = best.select("outlet", "item", "week", F.max("best").over(earlier).alias("before"))
    most = F.greatest("most", "before")
    return (weekly.join(best, ["outlet", "item", "week"]).where(F.col("total_gifts") > most)
            .select("outlet", "item", "total_gifts", (F.col("total_gifts") - most).alias("new_gifts"), "earned_at"))


def seen_after(weeks: DataFrame, given: DataFrame, seen: DataFrame) -> DataFrame:
    """The rows of ``seen`` for the outlets of a batch, once its notices are ``given``."""
    def sold(unit: str):
        return F.coalesce(F.sum(F.when(F.col("unit") == unit, F.col("quantity"))), F.lit(0))

    added = weeks.groupBy("outlet").agg(sold(BOTTLE).alias("new_bottles"), sold(CARTON).alias("new_cartons"))
    # Every new highest count has a notice.
    highest = given.groupBy("outlet", "item").agg(F.max("total_gifts").alias("most"))
    highest = highest.groupBy("outlet").agg(F.map_from_entries(F.collect_list(F.struct("item", "most"))).alias("now"))
    # A gift without a notice keeps its count.
    kept = F.map_filter(F.coalesce("most", F.create_map().cast("map<string,bigint>")),
                        lambda item, _: ~F.coalesce(F.map_contains_key("now", item), F.lit(False)))
    most = F.map_concat(kept, F.coalesce("now", F.create_map().cast("map<string,bigint>")))
    return added.join(seen, "outlet", "left").join(highest, "outlet", "left").select(
        "outlet", *[(F.coalesce(n, F.lit(0)) + F.col(f"new_{n}")).cast(AMOUNT).alias(n) for n in ("bottles", "cartons")],
        most.alias("most"))
