"""Giveaway log: liters implied by gifts handed out, and gift stock.

A giveaway row counts gifts, not liters.  Each outlet's rate says how many
liters one gift stands for, so liters can be estimated from hand-outs and
set beside the liters the sales log reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from promolens.functions.labels import liters_label, stock_label
from promolens.functions.units import BOTTLE, CARTON, exact_sum, floor_div, implied_liters
from promolens.operators.rewards import rule_total
from promolens.operators.running import week_of
from promolens.session import checkpoint_root
from promolens.sources.sinks import listed_problems

_PAIR = ["outlet", "merch_type"]


class UnratedGiveawayError(ValueError):
    """Hand-outs of a gift that has no liters-per-gift rate at that outlet."""


def unrated_giveaways(clean: DataFrame, rates: DataFrame) -> DataFrame:
    """(outlet, merch_type) pairs of the log, NULLs included, without a rate:
    ``outlet, merch_type, rows``.  Empty means every hand-out can be priced."""
    pairs = clean.groupBy(*_PAIR).agg(F.count(F.lit(1)).alias("rows"))
    return pairs.join(rates.select(*_PAIR), _PAIR, "left_anti")


def check_rates(df: DataFrame, rates: DataFrame) -> None:
    """Raise ``UnratedGiveawayError`` naming the (outlet, gift) pairs of
    ``df`` that have no rate.  The pairs are made distinct (map-side
    first) before the anti join, so the join sees one row per pair."""
    pairs = df.select(*_PAIR).distinct()
    found = listed_problems(pairs.join(rates.select(*_PAIR), _PAIR, "left_anti"), "unrated_giveaways")
    if found:
        raise UnratedGiveawayError(f"gifts without a liters-per-gift rate (outlet, gift): {found}")


def estimated_sales_detail(clean: DataFrame, rates: DataFrame) -> DataFrame:
    """The cleaned giveaway log with ``liters_sold = quantity x liters_per_item``.

    Columns: seq, date, outlet, promo, merch_type, quantity, liters_sold.
    A hand-out without a rate fails the job, which reads the log once.
    """
    joined = clean.join(rates.select(*_PAIR, "liters_per_item"), _PAIR, "left")
    pair = F.concat_ws(", ", *[F.coalesce(c, F.lit("null")) for c in _PAIR])
    missing = F.raise_error(F.concat(F.lit("gift without a liters-per-gift rate (outlet, gift): "), pair))
    rated = joined.where(F.when(F.col("liters_per_item").isNull(), missing.cast("boolean")).otherwise(True))
    return rated.select("seq", "date", "outlet", "promo", "merch_type", "quantity",
                        implied_liters("quantity", "liters_per_item").alias("liters_sold"))


def estimated_sales(clean: DataFrame, rates: DataFrame, check: bool = True) -> DataFrame:
    """Liters per non-null outlet inferred from gifts: ``outlet, liters_sold``.

    Hand-outs are first summed per (outlet, gift), then priced: the rate is
    fixed per pair, so pricing the pair total is the same as pricing every
    row, and the join sees one row per pair instead of one per hand-out.
    """
    used = used_by_pair(clean)
    if check:
        # One read of the log serves the check and the estimate.
        checkpoint_root(clean.sparkSession)
        used = used.checkpoint()
        check_rates(used, rates)
    return estimated_from_used(used, rates)


def used_by_pair(clean: DataFrame) -> DataFrame:
    """Gifts handed out per (outlet, merch_type), NULL pairs included:
    ``outlet, merch_type, used, rows``."""
    return clean.groupBy(*_PAIR).agg(exact_sum("quantity").alias("used"), F.count(F.lit(1)).alias("rows"))


def estimated_from_used(used: DataFrame, rates: DataFrame) -> DataFrame:
    """Price per-pair gift totals and add them up per outlet."""
    priced = used.where(F.col("outlet").isNotNull()).join(rates.select(*_PAIR, "liters_per_item"), _PAIR, "inner")
    return priced.groupBy("outlet").agg(
        F.coalesce(F.sum(implied_liters("used", "liters_per_item")), F.lit(0.0)).alias("liters_sold"))


def giveaway_totals(clean: DataFrame) -> DataFrame:
    """Gifts handed out per (outlet, merch_type), NULLs left out:
    ``outlet, merch_type, quantity, reports``."""
    return (used_by_pair(clean.where(F.col("outlet").isNotNull() & F.col("merch_type").isNotNull()))
            .select(*_PAIR, F.col("used").alias("quantity"), F.col("rows").alias("reports")))


def stock_from_used(used: DataFrame, stock: DataFrame) -> DataFrame:
    """Stock rows with what was used: driven by stock, so unused gifts show 0
    and hand-outs of unstocked gifts are ignored."""
    joined = stock.join(used.select(*_PAIR, "used"), _PAIR, "left").fillna(0.0, subset=["used"])
    remaining = F.col("initial_stock") - F.col("used")
    return joined.select("outlet", "merch_type", "initial_stock", "used", remaining.alias("remaining"),
                         stock_label("merch_type", remaining, "used", "initial_stock").alias("label"))


def giveaway_stock(clean: DataFrame, stock: DataFrame) -> DataFrame:
    """Stock left per outlet and gift after actual hand-outs, with a status line.

    ``outlet, merch_type, initial_stock, used, remaining, label``; remaining
    may go negative.
    """
    return stock_from_used(used_by_pair(clean), stock)


def low_stock(stock_table: DataFrame, min_share: float = 0.2) -> DataFrame:
    """Stock rows whose remaining gifts fall below ``min_share`` of the
    opening stock (overdrawn rows included), for restocking:
    ``outlet, merch_type, initial_stock, used, remaining, remaining_share``.
    Rows with no opening stock are listed when anything was used."""
    share = F.when(F.col("initial_stock") > 0, F.col("remaining") / F.col("initial_stock"))
    low = F.coalesce(share < min_share, F.col("used") > 0)
    return (stock_table.withColumn("remaining_share", share).where(low)
            .select("outlet", "merch_type", "initial_stock", "used", "remaining", "remaining_share"))


def with_liters_label(summary: DataFrame) -> DataFrame:
    """Add the chart label and sort by outlet (binary order)."""
    return summary.withColumn("label", liters_label("liters_sold")).orderBy("outlet")


def estimated_vs_reported(reported: DataFrame, estimated: DataFrame) -> DataFrame:
    """Reported liters beside liters implied by hand-outs, per outlet in either:
    ``outlet, reported_liters, estimated_liters, difference``."""
    r = reported.select("outlet", F.col("liters_sold").alias("reported_liters"))
    e = estimated.select("outlet", F.col("liters_sold").alias("estimated_liters"))
    both = r.join(e, "outlet", "full").fillna(0.0, subset=["reported_liters", "estimated_liters"])
    return both.select("outlet", "reported_liters", "estimated_liters",
                       (F.col("reported_liters") - F.col("estimated_liters")).alias("difference"))


def earned_vs_handed_out(earned: DataFrame, totals: DataFrame) -> DataFrame:
    """Gifts earned under the rules beside gifts reported handed out:
    ``outlet, item, earned, handed_out, gap`` (gap > 0: still owed)."""
    e = earned.select("outlet", "item", F.col("reward_qty").alias("earned"))
    h = totals.select("outlet", F.col("merch_type").alias("item"), F.col("quantity").alias("handed_out"))
    both = e.join(h, ["outlet", "item"], "full")
    both = both.fillna(0, subset=["earned"]).fillna(0.0, subset=["handed_out"])
    return both.select("outlet", "item", "earned", "handed_out",
                       (F.col("earned") - F.col("handed_out")).alias("gap"))


def _earlier_weeks(events: DataFrame, keys: list[str], sums: list[str]) -> DataFrame:
    """One row for each week of the keys, with each of ``sums`` over their earlier weeks."""
    earlier = Window.partitionBy(*keys).orderBy("week").rowsBetween(Window.unboundedPreceding, -1)
    weeks = events.groupBy(*keys, "week").agg(*[exact_sum(s).alias(s) for s in sums])
    return weeks.select(*keys, "week", *[F.coalesce(F.sum(s).over(earlier), F.lit(0.0)).alias(f"_{s}") for s in sums])


def _running(events: DataFrame, weeks: DataFrame, keys: list[str], sums: list[str]) -> DataFrame:
    """``events`` with each of ``sums`` added up over the rows of the same keys
    until ``received_at``, equal times included, and the other columns of ``weeks``.

    Rows are added within a week, and what came before it is in ``weeks`` (see
    ``_earlier_weeks``), so that the rows of a busy outlet are spread over its weeks.
    """
    now = Window.partitionBy(*keys, "week").orderBy("received_at")
    events = events.withColumns({s: F.coalesce(F.sum(s).over(now), F.lit(0.0)) for s in sums})
    # Rounding takes away what adding fractions of a gift or bottle leaves behind.
    return (events.join(weeks, [*keys, "week"]).withColumns({s: F.round(F.col(s) + F.col(f"_{s}"), 6) for s in sums})
            .drop(*[f"_{s}" for s in sums]))


def gifts_before_earned(clean: DataFrame, giveaways: DataFrame, rules: DataFrame) -> DataFrame:
    """Gifts handed out before the outlet's sales had earned them:
    ``outlet, item, first_at, hand_outs, max_excess``.

    At the arrival of each hand-out, the gifts handed out so far are set
    against those earned by the sales that had arrived by then.  Later sales
    never clear an earlier excess.  Gifts without a rule are left out.

    Weekly sums are made where the logs are read, so each log is exchanged in
    full only to put its reports in order.
    """
    week, quantity = week_of("received_at").alias("week"), F.col("quantity")
    sold = clean.where(F.col("outlet").isNotNull() & F.col("unit").isin(BOTTLE, CARTON)).select(
        "outlet", "received_at", week, F.when(F.col("unit") == BOTTLE, quantity).alias("bottles"),
        F.when(F.col("unit") == CARTON, quantity).alias("cartons"))
    given = giveaways.select("outlet", F.col("merch_type").alias("item"), "received_at", week, quantity.alias("handed"))
    pair, units = ["outlet", "item"], ["bottles", "cartons"]
    handed = _running(given, _earlier_weeks(given, pair, ["handed"]).join(rules, pair), pair, ["handed"])
    weeks = _earlier_weeks(sold.unionByName(given.select("outlet", "week"), allowMissingColumns=True), ["outlet"], units)
    events = _running(sold.unionByName(handed, allowMissingColumns=True), weeks, ["outlet"], units)
    earned = F.greatest(floor_div(rule_total("zero"), "threshold"), F.lit(0))
    return (events.where(F.col("item").isNotNull()).withColumn("excess", F.col("handed") - earned)
            .where(F.col("excess") > 0).groupBy("outlet", "item")
            .agg(F.min("received_at").alias("first_at"), F.count(F.lit(1)).alias("hand_outs"), F.max("excess").alias("max_excess")))


def settle(earned: DataFrame, totals: DataFrame, opening_stock: DataFrame) -> DataFrame:
    """What is left to do when a promotion ends, per outlet and gift:
    ``outlet, item, earned, handed_out, owed, in_stock, to_buy``.

    ``owed`` gifts are earned and not handed out; ``to_buy`` are those of them
    that the stock left does not cover.  A gift without a stock row has none;
    ``in_stock`` is negative when more was handed out than stocked.
    """
    zero = F.lit(0.0)
    stock = opening_stock.select("outlet", F.col("merch_type").alias("item"), "initial_stock")
    return (earned_vs_handed_out(earned, totals).join(stock, ["outlet", "item"], "left")
            .withColumn("owed", F.greatest(F.col("earned") - F.col("handed_out"), zero))
            .withColumn("in_stock", F.coalesce("initial_stock", zero) - F.col("handed_out"))
            .withColumn("to_buy", F.greatest(F.col("owed") - F.greatest("in_stock", zero), zero))
            .select("outlet", "item", "earned", "handed_out", "owed", "in_stock", "to_buy"))
