"""Gifts earned under "one gift per N units" rules.

Every variant sums first and floors afterwards, and every rule sees the full
totals of its outlet, so one gift never uses up units needed for another.
The log is always aggregated to one row per outlet *before* the rules are
joined (Catalyst does not push an aggregate below a join on its own), so the
join sees outlets x rules rows, never log rows x rules.

The variants differ in what a rule whose unit is neither ``botol`` nor
``dus`` counts (``other_unit``): nothing (``"zero"``), the carton total
(``"cartons"``) or the bottle total (``"bottles"``).

Joins are left to Spark's planner: the rule table grows with the number of
outlets, so it is broadcast only when its measured size is under the
broadcast threshold, and sort-merge joined otherwise.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolens.functions.units import BOTTLE, CARTON, PACK_SIZE, exact_sum, floor_div
from promolens.operators.sales import outlet_totals
from promolens.session import checkpoint_root
from promolens.sources.sinks import listed_problems


class UnknownOutletError(ValueError):
    """The log names outlets that have no rule document."""


def rule_total(other_unit: str = "zero") -> F.Column:
    """The total a rule divides: bottles for ``botol``, cartons for ``dus``,
    and for any other unit what ``other_unit`` names."""
    other = {"zero": F.lit(0.0), "cartons": F.col("cartons"), "bottles": F.col("bottles")}[other_unit]
    unit = F.col("unit")
    return F.when(unit == BOTTLE, F.col("bottles")).when(unit == CARTON, F.col("cartons")).otherwise(other)


def earned_from_totals(totals: DataFrame, rules: DataFrame, other_unit: str = "zero",
                       how: str = "inner") -> DataFrame:
    """One row per rule of each outlet in ``totals``:
    ``outlet, rule_pos, item, unit, threshold, reward_qty`` plus the totals columns.

    ``how="right"`` keeps every rule, giving outlets without totals zeros;
    ``how="left"`` keeps outlets without rules, with a NULL count.  Columns
    of ``totals`` that nobody reads are pruned away by the optimizer.
    """
    joined = totals.join(rules, "outlet", how)
    if how in ("right", "outer", "full"):
        joined = joined.fillna(0.0, subset=["bottles", "cartons"])
    return joined.withColumn("reward_qty", floor_div(rule_total(other_unit), "threshold"))


def rewards(clean: DataFrame, rules: DataFrame) -> DataFrame:
    """Gifts each reporting outlet has earned: ``outlet, item, reward_qty``.

    Outlets without rules and known outlets that never report give no row;
    zero and negative counts are kept.  A rule in an unknown unit earns 0.
    """
    return rewards_from_totals(outlet_totals(clean), rules)


def rewards_from_totals(totals: DataFrame, rules: DataFrame) -> DataFrame:
    """``rewards`` over a per-outlet totals table (also used by live totals)."""
    return earned_from_totals(totals, rules, "zero").select("outlet", "item", "reward_qty")


def earned_only(rewards_df: DataFrame) -> DataFrame:
    """Keep gift counts above zero (after aggregation)."""
    return rewards_df.where(F.col("reward_qty") > 0)


def with_procured(df: DataFrame, procured: int = 50) -> DataFrame:
    """Add a flat stock column ``procured`` for every gift."""
    return df.withColumn("procured", F.lit(procured).cast("long"))


def ledger_from_totals(totals: DataFrame, rules: DataFrame, procured: int = 50) -> DataFrame:
    """Merchandise ledger over per-outlet totals (also used by live totals)."""
    earned = with_procured(earned_only(earned_from_totals(totals, rules, "cartons")), procured)
    return earned.select(
        "outlet", "item", "procured",
        F.col("reward_qty").alias("used"),
        (F.col("procured") - F.col("reward_qty")).alias("remaining"),
        "last_date")


def merchandise_ledger(clean: DataFrame, rules: DataFrame, procured: int = 50) -> DataFrame:
    """Stock left after gifts earned, for each gift an outlet has earned.

    ``outlet, item, procured, used, remaining, last_date``.  A rule in an
    unknown unit counts cartons; only counts above 0 are listed; every gift
    starts from the same flat stock ``procured``; ``remaining`` may go
    negative (overdrawn).  ``last_date`` is the outlet's latest report date
    over all units.  No gift earned gives an empty table with these columns.
    """
    return ledger_from_totals(outlet_totals(clean), rules, procured)


def check_known_outlets(log: DataFrame, known: DataFrame) -> None:
    """Raise ``UnknownOutletError`` naming the log outlets (NULL included)
    without a rule document.  The names are distinct before the anti join."""
    log_outlets = log.select("outlet").distinct()
    unknown = log_outlets.join(known, log_outlets["outlet"].eqNullSafe(known["outlet"]), "left_anti")
    found = listed_problems(unknown, "unknown_outlets")
    if found:
        raise UnknownOutletError(f"outlets without a rule document: {found}")


def rewards_strict(clean: DataFrame, rules: DataFrame, known: DataFrame,
                   pack_size: int = PACK_SIZE) -> DataFrame:
    """Gifts per outlet and rule, refusing to run when an outlet has no rules.

    The check runs first and raises ``UnknownOutletError``.  Otherwise each
    rule divides the quantity reported in exactly its own unit; a unit other
    than ``botol`` or ``dus`` is taken to be counted in bottles and is
    divided by ``pack_size`` x threshold.  Zero counts are kept.
    """
    # One read of the log serves the check, the list of outlets and the totals.
    checkpoint_root(clean.sparkSession)
    by_unit = clean.groupBy("outlet", "unit").agg(exact_sum("quantity").alias("total")).checkpoint()
    check_known_outlets(by_unit, known)
    r = rules.join(by_unit.select("outlet").distinct(), "outlet", "left_semi")
    joined = r.join(by_unit, ["outlet", "unit"], "left").fillna(0.0, subset=["total"])
    divisor = F.when(F.col("unit").isin(BOTTLE, CARTON), F.col("threshold")).otherwise(pack_size * F.col("threshold"))
    return joined.select("outlet", "item", floor_div("total", divisor).alias("reward_qty"))


# The single rule set the wide dashboard applies to every outlet:
# one shirt per 3 cartons and one cloth per 2 bottles.
GLOBAL_RULES: tuple[tuple[str, str, int], ...] = (("shirt", CARTON, 3), ("cloth", BOTTLE, 2))


def rewards_wide(clean: DataFrame, global_rules: Sequence[tuple[str, str, int]] = GLOBAL_RULES) -> DataFrame:
    """One rule set for all outlets, one column per gift.

    One row per distinct outlet value; rows with a NULL outlet form one row
    whose counts are always 0.  Rules are given as (gift, unit, threshold).
    """
    units = sorted({u for _, u, _ in global_rules})
    sums = [exact_sum(F.when(F.col("unit") == u, F.col("quantity"))).alias(f"_t_{u}") for u in units]
    totals = clean.groupBy("outlet").agg(*sums)
    cols = [F.when(F.col("outlet").isNull(), F.lit(0)).otherwise(floor_div(f"_t_{u}", F.lit(n))).cast("long").alias(g)
            for g, u, n in global_rules]
    return totals.select("outlet", *cols)


def rewards_stacked(clean: DataFrame, rules: DataFrame) -> DataFrame:
    """Gifts when several rules give the same gift: counts of all its rules added.

    Every rule of every outlet in ``rules`` counts, with zero totals for an
    outlet that never reported; a unit other than ``dus`` counts bottles.
    Each rule is floored on its own, then summed per (outlet, item); only
    positive sums are kept.
    """
    return _stacked(clean, rules).select("outlet", "item", "reward_qty")


def _stacked(clean: DataFrame, rules: DataFrame) -> DataFrame:
    earned = earned_from_totals(outlet_totals(clean), rules, "bottles", how="right")
    return (earned.groupBy("outlet", "item")
            .agg(F.sum("reward_qty").alias("reward_qty"), F.min("rule_pos").alias("item_pos"))
            .where(F.col("reward_qty") > 0))


def rewards_stacked_in_rule_order(clean: DataFrame, rules: DataFrame, positions: DataFrame) -> DataFrame:
    """``rewards_stacked`` ordered as the rule file names outlets and gifts.

    ``outlet_pos, outlet, item_pos, item, reward_qty``.  ``positions`` has
    ``outlet, outlet_pos``; ``item_pos`` is the first rule of the outlet that
    gives the gift, whether or not that rule earned any.
    """
    return (_stacked(clean, rules).join(positions.select("outlet", "outlet_pos"), "outlet")
            .select("outlet_pos", "outlet", "item_pos", "item", "reward_qty").orderBy("outlet_pos", "item_pos"))


def rule_change_impact(clean: DataFrame, current: DataFrame, proposed: DataFrame) -> DataFrame:
    """Gifts each reporting outlet has under the current rules and would have
    under the proposed ones: ``outlet, item, current, proposed, change``.

    Several rules for one gift are floored each and then added.  A gift that
    one side does not know counts 0 there.
    """
    both = current.withColumn("new", F.lit(False)).unionByName(proposed.select(*current.columns).withColumn("new", F.lit(True)))
    earned = earned_from_totals(outlet_totals(clean), both, "zero")
    sides = earned.groupBy("outlet", "item").agg(
        F.sum(F.when(F.col("new"), 0).otherwise(F.col("reward_qty"))).alias("current"),
        F.sum(F.when(F.col("new"), F.col("reward_qty")).otherwise(0)).alias("proposed"))
    return sides.withColumn("change", F.col("proposed") - F.col("current"))


def rewards_snapshot(clean: DataFrame, rules: DataFrame, as_of: _dt.date | None = None) -> DataFrame:
    """One row per earning rule entry, stamped with the run date.

    ``date, outlet, rule_pos, item, reward_qty``: a gift earned by two
    entries gives two rows; counts of 0 or less are dropped; a rule in an
    unknown unit earns 0.  ``as_of`` defaults to today and filters nothing.
    """
    stamp = F.lit(as_of).cast("date") if as_of is not None else F.current_date()
    earned = earned_from_totals(outlet_totals(clean), rules, "zero").where(F.col("reward_qty") > 0)
    return earned.select(stamp.alias("date"), "outlet", "rule_pos", "item", "reward_qty")


def rewards_in_report_order(clean: DataFrame, rules: DataFrame) -> DataFrame:
    """``rewards`` rows ordered as users see them: by each outlet's first
    report (``first_seq``), then rule order (``rule_pos``)."""
    earned = earned_from_totals(outlet_totals(clean), rules, "zero")
    return (earned.select("outlet", "item", "reward_qty", "first_seq", "rule_pos")
            .orderBy("first_seq", "rule_pos"))


def silent_outlets(clean: DataFrame, known: DataFrame, rules: DataFrame) -> DataFrame:
    """Known outlets with no usable sales report: ``outlet, rules`` (their valid rule count)."""
    reporting = clean.select("outlet").where(F.col("outlet").isNotNull()).distinct()
    silent = known.join(reporting, "outlet", "left_anti")
    counts = rules.groupBy("outlet").agg(F.count(F.lit(1)).alias("rules"))
    return silent.join(counts, "outlet", "left").select("outlet", F.coalesce("rules", F.lit(0)).alias("rules"))


def reward_liability_by_item(ledger: DataFrame) -> DataFrame:
    """Gifts owed per gift across outlets: ``item, outlets, gifts_owed, overdrawn``."""
    return ledger.groupBy("item").agg(
        F.count(F.lit(1)).alias("outlets"),
        F.sum("used").alias("gifts_owed"),
        F.count(F.when(F.col("remaining") < 0, True)).alias("overdrawn"))


def ledger_against_stock(ledger: DataFrame, opening_stock: DataFrame) -> DataFrame:
    """Ledger rows set against the outlet's real opening stock instead of a flat one.

    ``outlet, item, used, initial_stock, remaining``; NULL stock when the
    outlet does not stock that gift.
    """
    stock = opening_stock.select("outlet", F.col("merch_type").alias("item"), "initial_stock")
    return (ledger.select("outlet", "item", "used").join(stock, ["outlet", "item"], "left")
            .select("outlet", "item", "used", "initial_stock",
                    (F.col("initial_stock") - F.col("used")).alias("remaining")))
