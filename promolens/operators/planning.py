"""Planning ahead: stock to send or buy, thresholds that the stock can bear, suspicious reports and next month's liters."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolens.functions.units import BOTTLE, CARTON, exact_sum, floor_div
from promolens.operators.rewards import earned_from_totals, rule_total
from promolens.operators.running import with_earlier
from promolens.session import checkpoint_root


def stock_balance(settlement: DataFrame, opening_stock: DataFrame) -> DataFrame:
    """Whole gifts that each outlet can spare or misses: ``outlet, item, spare, missing``.

    Stock of a gift that was neither earned nor handed out is spare in full.
    """
    stock = opening_stock.select("outlet", F.col("merch_type").alias("item"), "initial_stock")
    both = settlement.join(stock, ["outlet", "item"], "full")
    spare = F.coalesce(F.floor(F.col("in_stock") - F.col("owed")), "initial_stock")
    return both.select("outlet", "item", F.greatest(spare, F.lit(0)).cast("long").alias("spare"),
                       F.coalesce(F.ceil("to_buy"), F.lit(0)).cast("long").alias("missing"))


def transfers(balance: DataFrame) -> DataFrame:
    """Which outlet sends how many gifts to which: ``item, from_outlet, to_outlet, quantity``.

    For each gift, the spare ones of all outlets stand in line by outlet name
    and so do the missing ones; the first goes to the first, and so on until
    one line ends.  An outlet holds a stretch of its line, and where the
    stretches of two outlets overlap gifts move.
    """
    kinds = F.explode(F.array(*[F.struct(F.lit(k).alias("line"), F.col(k).alias("quantity")) for k in ("spare", "missing")]))
    waiting = balance.select("item", "outlet", kinds.alias("k")).select("item", "outlet", "k.*").where(F.col("quantity") > 0)
    lines = with_earlier(waiting, ["item", "line"], ["outlet"], {"start": ("sum", F.col("quantity"))})
    checkpoint_root(balance.sparkSession)
    lines = lines.withColumn("end", F.col("start") + F.col("quantity")).checkpoint()

    def begun(line: str):
        return F.max(F.when(F.col("line") == line, F.col("start")))

    # Who stands at a place is who began last, so only places where somebody begins matter.
    places = lines.groupBy("item", "start").agg(begun("spare").alias("spare"), begun("missing").alias("missing"))
    places = with_earlier(places, ["item"], ["start"], {"last_spare": ("max", F.col("spare")), "last_missing": ("max", F.col("missing"))})
    places = places.select("item", F.col("start").alias("place"), F.coalesce("spare", "last_spare").alias("spare"),
                           F.coalesce("missing", "last_missing").alias("missing"))
    sender, receiver = (lines.where(F.col("line") == line).select("item", F.col("start").alias(line), F.col("outlet").alias(name),
                                                                  F.col("end").alias(f"{line}_end"))
                        for line, name in (("spare", "from_outlet"), ("missing", "to_outlet")))
    moved = F.least("spare_end", "missing_end") - F.col("place")
    return (places.join(sender, ["item", "spare"]).join(receiver, ["item", "missing"]).withColumn("quantity", moved)
            .where(F.col("quantity") > 0).select("item", "from_outlet", "to_outlet", "quantity"))


def still_to_buy(balance: DataFrame, moved: DataFrame) -> DataFrame:
    """Gifts that no outlet can send: ``outlet, item, quantity``."""
    got = moved.groupBy("item", F.col("to_outlet").alias("outlet")).agg(F.sum("quantity").alias("got"))
    left = F.col("missing") - F.coalesce("got", F.lit(0))
    return (balance.join(got, ["outlet", "item"], "left").withColumn("quantity", left)
            .where(F.col("quantity") > 0).select("outlet", "item", "quantity"))


def fitted_rules(totals: DataFrame, rules: DataFrame, opening_stock: DataFrame) -> DataFrame:
    """Thresholds raised just enough for the opening stock to cover the gifts earned.

    ``outlet, rule_pos, item, unit, threshold, earned, initial_stock,
    new_threshold, new_earned``, one row for each rule.  No threshold falls; a
    rule whose gift the outlet does not stock keeps its own.
    """
    stock = opening_stock.select("outlet", F.col("merch_type").alias("item"), "initial_stock")
    earned = earned_from_totals(totals, rules, "zero", how="right").join(stock, ["outlet", "item"], "left")
    total, limit = rule_total("zero"), F.greatest("initial_stock", F.lit(0))
    # The smallest n with total / n below limit + 1; the quotient is rounded, so its neighbours are tried as well.
    near = F.floor(total / (limit + 1))
    tried = F.transform(F.array(F.lit(0), F.lit(1), F.lit(2)), lambda k: F.greatest(near + k, F.col("threshold")))
    enough = F.element_at(F.filter(tried, lambda n: F.floor(total / n) <= limit), 1)
    fits = F.col("initial_stock").isNull() | (F.col("reward_qty") <= limit)
    new = F.when(fits, F.col("threshold")).otherwise(enough).cast("long")
    return earned.withColumn("new_threshold", new).select(
        "outlet", "rule_pos", "item", "unit", "threshold", F.col("reward_qty").alias("earned"), "initial_stock",
        "new_threshold", floor_div(total, "new_threshold").alias("new_earned"))


def unusual_reports(clean: DataFrame, times: float = 20.0) -> DataFrame:
    """Reports of bottles or cartons with an outlet, and whether they are ``unusual``:
    above ``times`` the outlet's median quantity in the unit.

    The median is over quantities above 0.  It is exact and counts each
    distinct quantity once per task before the shuffle.
    """
    rows = clean.where(F.col("outlet").isNotNull() & F.col("unit").isin(BOTTLE, CARTON))
    usual = rows.where(F.col("quantity") > 0).groupBy("outlet", "unit").agg(F.percentile("quantity", F.lit(0.5)).alias("_usual"))
    flagged = rows.join(usual, ["outlet", "unit"], "left")
    return flagged.select(*clean.columns, F.coalesce(F.col("quantity") > times * F.col("_usual"), F.lit(False)).alias("unusual"))


def gifts_at_stake(flagged: DataFrame, rules: DataFrame) -> DataFrame:
    """Gifts that rest on unusual reports: ``outlet, item, earned, supported, at_stake, reports``.

    ``supported`` gifts are earned without the unusual reports, ``reports`` is
    how many of those the outlet has in the rule's unit.
    """
    def quantity(unit: str, usual_only: bool):
        return exact_sum(F.when((F.col("unit") == unit) & ~(F.col("unusual") & F.lit(usual_only)), F.col("quantity")))

    totals = flagged.groupBy("outlet").agg(
        quantity(BOTTLE, False).alias("bottles"), quantity(CARTON, False).alias("cartons"),
        quantity(BOTTLE, True).alias("usual_bottles"), quantity(CARTON, True).alias("usual_cartons"),
        *[F.count(F.when((F.col("unit") == u) & F.col("unusual"), True)).alias(f"odd_{u}") for u in (BOTTLE, CARTON)])
    earned = earned_from_totals(totals, rules, "zero")
    usual = earned.withColumns({"bottles": F.col("usual_bottles"), "cartons": F.col("usual_cartons")})
    supported = usual.withColumn("supported", floor_div(rule_total("zero"), "threshold"))
    odd = F.when(F.col("unit") == BOTTLE, F.col(f"odd_{BOTTLE}")).otherwise(F.col(f"odd_{CARTON}"))
    return (supported.where(F.col("reward_qty") > F.col("supported"))
            .select("outlet", "item", F.col("reward_qty").alias("earned"), "supported",
                    (F.col("reward_qty") - F.col("supported")).alias("at_stake"), odd.alias("reports")))


def liters_forecast(clean: DataFrame, month: _dt.date, months: int = 5) -> DataFrame:
    """Liters each outlet is likely to report for ``month`` (its first day): ``outlet, forecast_liters``.

    The forecast is the median of the outlet's liters in the ``months`` months
    before, of which those without a report count as 0: a single mistyped
    report or an unusually good month does not move it.  Only reports that had
    arrived before the month are used.
    """
    first = F.lit(month).cast("date")
    known = clean.where(F.col("outlet").isNotNull() & F.col("date").isNotNull()
                        & (F.unix_seconds("received_at") < F.unix_date(first) * 86400))
    sums = [exact_sum(F.when(F.trunc("date", "month") == F.add_months(first, -k), F.col("liters_sold"))).alias(f"m{k}")
            for k in range(1, months + 1)]
    ranked = F.sort_array(F.array(*[f"m{k}" for k in range(1, months + 1)]))
    return known.groupBy("outlet").agg(*sums).select("outlet", F.get(ranked, F.lit((months - 1) // 2)).alias("forecast_liters"))
