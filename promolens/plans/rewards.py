"""Jobs that load rules and turn sales totals into gifts earned."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from promolens.operators import planning
from promolens.operators import rewards as rw
from promolens.operators.cleaning import REQUIRE_NONE
from promolens.operators.sales import outlet_totals
from promolens.plans import sql_parts as q
from promolens.plans.common import clean_sales, known, rule_lists, rules, table
from promolens.session import work_folder
from promolens.sources import rules as rule_io
from promolens.sources.sinks import publish

# The run date stamped on snapshots; fixed so a rerun reproduces a report.
SNAPSHOT_DATE = _dt.date(2025, 10, 1)
# Stock of every gift at every outlet when the ledger assumes a flat stock.
FLAT_STOCK = 50
# A report is unusual above so many times the outlet's median quantity.
UNUSUAL_TIMES = 20.0


def load_rules(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Map-form rule documents as one row per valid rule.

    Publishes beside it, under ``out``, the quarantine of rules left out for
    a missing, zero or negative threshold and the list of known outlets
    (empty documents included), and returns the published rule table.
    """
    out = out or work_folder(spark, "load_rules")
    docs = table(spark, folder, "rule_docs")
    publish({
        "rules": rule_io.load_rules(docs),
        "quarantine": rule_io.rule_doc_problems(docs),
        "known_outlets": rule_io.known_outlets(docs),
    }, out)
    return spark.read.parquet(f"{out}/rules")


def load_rule_lists(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """List-form rule documents as one row per valid entry; publishes the
    quarantine of entries left out beside it under ``out``."""
    out = out or work_folder(spark, "load_rule_lists")
    lists = table(spark, folder, "rule_lists")
    publish({
        "rules": rule_io.load_rule_lists(lists),
        "quarantine": rule_io.rule_list_problems(lists),
    }, out)
    return spark.read.parquet(f"{out}/rules")


def rule_problems(spark: SparkSession, folder: str) -> DataFrame:
    """Rule entries quarantined at load, from both forms."""
    return rule_io.rule_problems(table(spark, folder, "rule_docs"), table(spark, folder, "rule_lists"))


def rewards(spark: SparkSession, folder: str) -> DataFrame:
    """Gifts earned per outlet and rule, zeros kept."""
    return rw.rewards(clean_sales(spark, folder), rules(spark, folder))


def rewards_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Gifts per outlet and rule; fails when the log names an outlet without rules."""
    return rw.rewards_strict(clean_sales(spark, folder), rules(spark, folder), known(spark, folder))


def merchandise_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Flat stock, gifts used and stock remaining per earned gift."""
    return rw.merchandise_ledger(clean_sales(spark, folder), rules(spark, folder), FLAT_STOCK)


def rewards_wide(spark: SparkSession, folder: str) -> DataFrame:
    """One global rule set, one column per gift, lenient cleaning."""
    return rw.rewards_wide(clean_sales(spark, folder, REQUIRE_NONE))


def rewards_stacked(spark: SparkSession, folder: str) -> DataFrame:
    """Gifts earned when several list rules give the same gift."""
    return rw.rewards_stacked(clean_sales(spark, folder), rule_lists(spark, folder))


def rewards_snapshot(spark: SparkSession, folder: str, as_of: _dt.date = SNAPSHOT_DATE) -> DataFrame:
    """One dated row per earning list-rule entry."""
    return rw.rewards_snapshot(clean_sales(spark, folder), rule_lists(spark, folder), as_of)


def rewards_in_report_order(spark: SparkSession, folder: str) -> DataFrame:
    """Rewards ordered by each outlet's first report, then rule order."""
    return rw.rewards_in_report_order(clean_sales(spark, folder), rules(spark, folder))


def silent_outlets(spark: SparkSession, folder: str) -> DataFrame:
    """Known outlets that never filed a usable report."""
    return rw.silent_outlets(clean_sales(spark, folder), known(spark, folder), rules(spark, folder))


def reward_liability_by_item(spark: SparkSession, folder: str) -> DataFrame:
    """Gifts owed per gift across all outlets."""
    return rw.reward_liability_by_item(merchandise_ledger(spark, folder))


def ledger_against_stock(spark: SparkSession, folder: str) -> DataFrame:
    """Gifts earned set against each outlet's real opening stock."""
    return rw.ledger_against_stock(merchandise_ledger(spark, folder), table(spark, folder, "opening_stock"))


def rule_change_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Gifts each outlet would gain or lose if the list-form rules replaced the map-form ones."""
    return rw.rule_change_impact(clean_sales(spark, folder), rules(spark, folder), rule_lists(spark, folder))


def fit_rules_to_stock(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Reward rules for the next promotion that the opening stock would have covered.

    The rule documents with the new thresholds are written as one rule file,
    ``out/rule_file``, in the shape that ``ledger_from_rule_file`` reads.
    """
    out, docs = out or work_folder(spark, "fit_rules_to_stock"), table(spark, folder, "rule_docs")
    fitted = planning.fitted_rules(outlet_totals(clean_sales(spark, folder)), rule_io.load_rules(docs), table(spark, folder, "opening_stock"))
    publish({"rules": fitted}, out)
    fitted = spark.read.parquet(f"{out}/rules")
    rule_io.write_rule_file(rule_io.with_thresholds(docs, fitted), f"{out}/rule_file")
    return fitted.drop("rule_pos")


def gifts_on_unusual_reports(spark: SparkSession, folder: str, out: str | None = None, times: float = UNUSUAL_TIMES) -> DataFrame:
    """Earned gifts that rest on reports far above the outlet's usual size.

    The unusual reports themselves are published under ``out`` as ``reports``.
    """
    clean = clean_sales(spark, folder)
    flagged = planning.unusual_reports(clean, times)
    publish({"reports": flagged.where("unusual").select(*clean.columns)}, out or work_folder(spark, "gifts_on_unusual_reports"))
    return planning.gifts_at_stake(flagged, rules(spark, folder))


def ledger_from_rule_file(spark: SparkSession, folder: str, rule_file: str, out: str | None = None) -> DataFrame:
    """The merchandise ledger with the rules of one JSON file for all outlets.

    Rules without a positive threshold earn nothing and are published under
    ``out`` as ``quarantine``.  A missing or malformed file fails the job.
    """
    docs = rule_io.read_rule_file(spark, rule_file)
    publish({"quarantine": rule_io.rule_doc_problems(docs)}, out or work_folder(spark, "ledger_from_rule_file"))
    return rw.merchandise_ledger(clean_sales(spark, folder), rule_io.load_rules(docs), FLAT_STOCK)


def rewards_stacked_in_rule_order(spark: SparkSession, folder: str, rule_file: str) -> DataFrame:
    """Stacked rewards in the order in which a list-form rule file names outlets and gifts."""
    lists = rule_io.read_rule_list_file(spark, rule_file)
    return rw.rewards_stacked_in_rule_order(clean_sales(spark, folder), rule_io.load_rule_lists(lists), lists)


LOAD_RULES_SQL = f"SELECT outlet, rule_pos, item, unit, threshold FROM ({q.RULES_SQL}) AS r"
LOAD_RULE_LISTS_SQL = f"SELECT outlet, rule_pos, item, unit, threshold FROM ({q.RULE_LIST_RULES_SQL}) AS r"
RULE_PROBLEMS_SQL = f"""
SELECT 'docs' AS source, outlet, rule_pos, item, unit, threshold,
       CASE WHEN threshold IS NULL THEN 'missing' ELSE 'not_positive' END AS reason
FROM ({q.RULE_DOC_ENTRIES_SQL}) AS d WHERE threshold IS NULL OR threshold <= 0
UNION ALL
SELECT 'lists', outlet, rule_pos, item, unit, threshold,
       CASE WHEN threshold IS NULL THEN 'missing' ELSE 'not_positive' END
FROM ({q.RULE_LIST_ENTRIES_SQL}) AS l WHERE threshold IS NULL OR threshold <= 0"""

_T_ZERO = "CASE WHEN r.unit = 'botol' THEN t.bottles WHEN r.unit = 'dus' THEN t.cartons ELSE 0 END"
_T_CARTONS = "CASE WHEN r.unit = 'botol' THEN t.bottles ELSE t.cartons END"
REWARDS_SQL = q.with_clean(f"""
SELECT t.outlet, r.item, CAST(floor(({_T_ZERO}) / r.threshold) AS BIGINT) AS reward_qty
FROM totals AS t JOIN rules AS r USING (outlet)""")
_LEDGER = f"""
SELECT t.outlet, r.item, CAST({FLAT_STOCK} AS BIGINT) AS procured, CAST(floor(({_T_CARTONS}) / r.threshold) AS BIGINT) AS used,
       CAST({FLAT_STOCK} AS BIGINT) - CAST(floor(({_T_CARTONS}) / r.threshold) AS BIGINT) AS remaining, t.last_date
FROM totals AS t JOIN rules AS r USING (outlet) WHERE floor(({_T_CARTONS}) / r.threshold) > 0"""
MERCHANDISE_LEDGER_SQL = q.with_clean(_LEDGER)
REWARDS_WIDE_SQL = f"""
SELECT outlet,
  CASE WHEN outlet IS NULL THEN 0 ELSE CAST(floor(coalesce(sum(quantity) FILTER (WHERE unit = 'dus'), 0) / 3) AS BIGINT) END AS shirt,
  CASE WHEN outlet IS NULL THEN 0 ELSE CAST(floor(coalesce(sum(quantity) FILTER (WHERE unit = 'botol'), 0) / 2) AS BIGINT) END AS cloth
FROM ({q.TYPED_SALES_LOG_SQL}) AS c GROUP BY outlet"""
REWARDS_STACKED_SQL = q.with_clean("""
SELECT r.outlet, r.item, CAST(sum(floor(
         CASE WHEN r.unit = 'dus' THEN coalesce(t.cartons, 0) ELSE coalesce(t.bottles, 0) END / r.threshold)) AS BIGINT) AS reward_qty
FROM lrules AS r LEFT JOIN totals AS t USING (outlet)
GROUP BY r.outlet, r.item HAVING sum(floor(
         CASE WHEN r.unit = 'dus' THEN coalesce(t.cartons, 0) ELSE coalesce(t.bottles, 0) END / r.threshold)) > 0""")
REWARDS_SNAPSHOT_SQL = q.with_clean(f"""
SELECT DATE '{SNAPSHOT_DATE.isoformat()}' AS date, t.outlet, r.rule_pos, r.item,
       CAST(floor(({_T_ZERO}) / r.threshold) AS BIGINT) AS reward_qty
FROM totals AS t JOIN lrules AS r USING (outlet) WHERE floor(({_T_ZERO}) / r.threshold) > 0""")
REWARDS_IN_REPORT_ORDER_SQL = q.with_clean(f"""
SELECT t.outlet, r.item, CAST(floor(({_T_ZERO}) / r.threshold) AS BIGINT) AS reward_qty, t.first_seq, r.rule_pos
FROM totals AS t JOIN rules AS r USING (outlet) ORDER BY t.first_seq, r.rule_pos""")
SILENT_OUTLETS_SQL = q.with_clean("""
SELECT d.outlet, CAST((SELECT count(*) FROM rules AS r WHERE r.outlet = d.outlet) AS BIGINT) AS rules
FROM rule_docs AS d WHERE d.outlet NOT IN (SELECT outlet FROM clean WHERE outlet IS NOT NULL)""")
REWARD_LIABILITY_BY_ITEM_SQL = q.with_clean(f"""
SELECT item, count(*) AS outlets, CAST(sum(used) AS BIGINT) AS gifts_owed,
       count(*) FILTER (WHERE remaining < 0) AS overdrawn
FROM ({_LEDGER}) AS l GROUP BY item""")
LEDGER_AGAINST_STOCK_SQL = q.with_clean(f"""
SELECT l.outlet, l.item, l.used, s.initial_stock, s.initial_stock - l.used AS remaining
FROM ({_LEDGER}) AS l LEFT JOIN opening_stock AS s ON s.outlet = l.outlet AND s.merch_type = l.item""")
RULE_CHANGE_IMPACT_SQL = q.with_clean(f"""
SELECT outlet, item, CAST(sum(old) AS BIGINT) AS current, CAST(sum(new) AS BIGINT) AS proposed,
       CAST(sum(new) - sum(old) AS BIGINT) AS change
FROM (SELECT t.outlet, r.item, floor(({_T_ZERO}) / r.threshold) AS old, 0 AS new FROM totals AS t JOIN rules AS r USING (outlet)
      UNION ALL
      SELECT t.outlet, r.item, 0, floor(({_T_ZERO}) / r.threshold) FROM totals AS t JOIN lrules AS r USING (outlet)) AS e
GROUP BY outlet, item""")

_TOTAL = "CASE WHEN r.unit = 'botol' THEN coalesce(t.bottles, 0) WHEN r.unit = 'dus' THEN coalesce(t.cartons, 0) ELSE 0 END"
FIT_RULES_TO_STOCK_SQL = q.with_clean(f"""
, e AS (SELECT r.*, {_TOTAL} AS total, s.initial_stock, greatest(s.initial_stock, 0) AS most
        FROM rules AS r LEFT JOIN totals AS t USING (outlet)
        LEFT JOIN opening_stock AS s ON s.outlet = r.outlet AND s.merch_type = r.item),
n AS (SELECT *, CASE WHEN initial_stock IS NULL OR floor(total / threshold) <= most THEN threshold
                     ELSE CAST(floor(total / (most + 1)) AS BIGINT) + 1 END AS new_threshold FROM e)
SELECT outlet, item, unit, threshold, CAST(floor(total / threshold) AS BIGINT) AS earned, initial_stock, new_threshold,
       CAST(floor(total / new_threshold) AS BIGINT) AS new_earned FROM n""")
GIFTS_ON_UNUSUAL_REPORTS_SQL = q.with_clean(f"""
, d AS (SELECT outlet, unit, quantity FROM clean WHERE outlet IS NOT NULL AND unit IN ('botol', 'dus')),
u AS (SELECT outlet, unit, median(quantity) AS usual FROM d WHERE quantity > 0 GROUP BY outlet, unit),
t AS (SELECT outlet, unit, sum(quantity) AS total,
             coalesce(sum(quantity) FILTER (WHERE NOT coalesce(quantity > {UNUSUAL_TIMES} * usual, false)), 0) AS usual_total,
             count(*) FILTER (WHERE quantity > {UNUSUAL_TIMES} * usual) AS reports
      FROM d LEFT JOIN u USING (outlet, unit) GROUP BY outlet, unit),
g AS (SELECT outlet, item, CAST(floor(total / threshold) AS BIGINT) AS earned,
             CAST(floor(usual_total / threshold) AS BIGINT) AS supported, reports FROM rules JOIN t USING (outlet, unit))
SELECT outlet, item, earned, supported, earned - supported AS at_stake, reports FROM g WHERE earned > supported""")
