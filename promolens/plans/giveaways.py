"""Jobs over the giveaway log: liters implied by gifts, gift stock, and
gifts handed out against gifts earned."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from promolens.operators import cleaning, planning, quality
from promolens.operators import giveaways as gv
from promolens.operators import rewards as rw
from promolens.operators import sales
from promolens.plans import sql_parts as q
from promolens.plans.common import clean_giveaways, clean_sales, known, rules, table
from promolens.session import work_folder
from promolens.sources.sinks import publish, write_table


def estimated_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Liters per outlet inferred from gifts handed out; fails on an unrated gift."""
    return gv.estimated_sales(clean_giveaways(spark, folder), table(spark, folder, "giveaway_rates"))


def estimated_sales_detail(spark: SparkSession, folder: str) -> DataFrame:
    """The clean giveaway log with the liters each hand-out stands for."""
    return gv.estimated_sales_detail(clean_giveaways(spark, folder), table(spark, folder, "giveaway_rates"))


def giveaway_stock(spark: SparkSession, folder: str) -> DataFrame:
    """Stock left per outlet and gift after actual hand-outs."""
    return gv.giveaway_stock(clean_giveaways(spark, folder), table(spark, folder, "opening_stock"))


def giveaway_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Gifts handed out per outlet and gift."""
    return gv.giveaway_totals(clean_giveaways(spark, folder))


def unrated_giveaways(spark: SparkSession, folder: str) -> DataFrame:
    """Hand-out pairs with no liters-per-gift rate."""
    return gv.unrated_giveaways(clean_giveaways(spark, folder), table(spark, folder, "giveaway_rates"))


def estimated_vs_reported_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Reported liters beside liters implied by hand-outs, per outlet."""
    return gv.estimated_vs_reported(sales.sales_summary(clean_sales(spark, folder)), estimated_sales(spark, folder))


def earned_vs_handed_out(spark: SparkSession, folder: str) -> DataFrame:
    """Gifts earned under the rules beside gifts reported handed out."""
    earned = rw.rewards(clean_sales(spark, folder), rules(spark, folder))
    return gv.earned_vs_handed_out(earned, gv.giveaway_totals(clean_giveaways(spark, folder)))


# Share of the opening stock below which a gift should be restocked.
RESTOCK_SHARE = 0.2


def stock_reorder_alerts(spark: SparkSession, folder: str, min_share: float = RESTOCK_SHARE) -> DataFrame:
    """Stock rows whose remaining gifts fall below a share of the opening stock."""
    return gv.low_stock(giveaway_stock(spark, folder), min_share)


def giveaway_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Dirty rows of the giveaway log by kind, eight checks."""
    return quality.giveaway_quality_report(table(spark, folder, "giveaway_reports"),
                                           table(spark, folder, "giveaway_rates"))


def backdated_giveaways(spark: SparkSession, folder: str) -> DataFrame:
    """Per outlet, hand-outs dated over a week before arrival or after it."""
    return quality.backdated_reports(clean_giveaways(spark, folder))


def gifts_before_earned(spark: SparkSession, folder: str) -> DataFrame:
    """Gifts handed out before the outlet's reported sales had earned them."""
    return gv.gifts_before_earned(clean_sales(spark, folder), clean_giveaways(spark, folder), rules(spark, folder))


def promotion_settlement(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Gifts earned, handed out, owed and to buy when the promotion closes.

    Both logs are repaired first: resent copies go, and an outlet name that
    differs from one known outlet only in case or blanks becomes that outlet.
    Publishes the repaired ``sales_log`` and ``giveaway_log`` under ``out``,
    and the usable reports whose outlet is still missing or unknown as
    ``unknown_outlets``.
    """
    out, outlets = out or work_folder(spark, "promotion_settlement"), known(spark, folder)
    publish({name: quality.repaired_log(table(spark, folder, source), outlets)
             for name, source in (("sales_log", "sales_reports"), ("giveaway_log", "giveaway_reports"))}, out)
    logs = [spark.read.parquet(f"{out}/{name}") for name in ("sales_log", "giveaway_log")]
    sold, given = cleaning.clean_sales_log(logs[0]), cleaning.clean_giveaway_log(logs[1])
    # Unknown names are far fewer than known ones.  Stored, their size is known
    # before the join, so that the reports need not be exchanged for it.
    unknown = f"{work_folder(spark, 'unknown_names')}/names"
    write_table(quality.unknown_names(cleaning.union_reports(*[log.select("outlet") for log in logs]), outlets), unknown)
    reports, names = cleaning.union_reports(sold, given), spark.read.parquet(unknown)
    publish({"unknown_outlets": reports.join(names, reports["outlet"].eqNullSafe(names["outlet"]), "left_semi")}, out)
    return gv.settle(rw.rewards(sold, rules(spark, folder)), gv.giveaway_totals(given), table(spark, folder, "opening_stock"))


def stock_transfer_plan(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Gifts that outlets with spare stock send to outlets that still owe some.

    Works on the settlement of the promotion, which is published under ``out``
    with its logs; the gifts that must be bought after all transfers are
    published as ``to_buy``.
    """
    out = out or work_folder(spark, "stock_transfer_plan")
    publish({"settlement": promotion_settlement(spark, folder, out)}, out)
    balance = planning.stock_balance(spark.read.parquet(f"{out}/settlement"), table(spark, folder, "opening_stock"))
    publish({"transfers": planning.transfers(balance)}, out)
    moved = spark.read.parquet(f"{out}/transfers")
    publish({"to_buy": planning.still_to_buy(balance, moved)}, out)
    return moved


_GTOTALS = """
SELECT outlet, merch_type, sum(quantity) AS quantity, count(*) AS reports FROM gclean
WHERE outlet IS NOT NULL AND merch_type IS NOT NULL GROUP BY outlet, merch_type"""
_ESTIMATED = """
SELECT g.outlet, coalesce(sum(g.quantity * r.liters_per_item), 0) AS liters_sold
FROM gclean AS g JOIN giveaway_rates AS r ON r.outlet = g.outlet AND r.merch_type = g.merch_type
WHERE g.outlet IS NOT NULL GROUP BY g.outlet"""
ESTIMATED_SALES_SQL = q.with_clean(_ESTIMATED)
ESTIMATED_SALES_DETAIL_SQL = q.with_clean("""
SELECT g.seq, g.date, g.outlet, g.promo, g.merch_type, g.quantity, g.quantity * r.liters_per_item AS liters_sold
FROM gclean AS g JOIN giveaway_rates AS r ON r.outlet = g.outlet AND r.merch_type = g.merch_type""")
GIVEAWAY_STOCK_SQL = q.with_clean("""
SELECT s.outlet, s.merch_type, s.initial_stock, coalesce(u.used, 0) AS used,
       s.initial_stock - coalesce(u.used, 0) AS remaining,
       s.merch_type || ': ' || CAST(CAST(trunc(s.initial_stock - coalesce(u.used, 0)) AS BIGINT) AS VARCHAR)
         || ' remaining (used ' || CAST(CAST(trunc(coalesce(u.used, 0)) AS BIGINT) AS VARCHAR)
         || ' of ' || CAST(s.initial_stock AS VARCHAR) || ')' AS label
FROM opening_stock AS s LEFT JOIN (
  SELECT outlet, merch_type, sum(quantity) AS used FROM gclean GROUP BY outlet, merch_type) AS u
ON u.outlet = s.outlet AND u.merch_type = s.merch_type""")
GIVEAWAY_TOTALS_SQL = q.with_clean(_GTOTALS)
UNRATED_GIVEAWAYS_SQL = q.with_clean("""
SELECT g.outlet, g.merch_type, count(*) AS rows FROM gclean AS g
WHERE NOT EXISTS (SELECT 1 FROM giveaway_rates AS r WHERE r.outlet = g.outlet AND r.merch_type = g.merch_type)
GROUP BY g.outlet, g.merch_type""")
ESTIMATED_VS_REPORTED_SALES_SQL = q.with_clean(f"""
SELECT coalesce(t.outlet, e.outlet) AS outlet, coalesce(t.liters_sold, 0) AS reported_liters,
       coalesce(e.liters_sold, 0) AS estimated_liters, coalesce(t.liters_sold, 0) - coalesce(e.liters_sold, 0) AS difference
FROM totals AS t FULL JOIN ({_ESTIMATED}) AS e ON e.outlet = t.outlet""")
_T_ZERO = "CASE WHEN r.unit = 'botol' THEN t.bottles WHEN r.unit = 'dus' THEN t.cartons ELSE 0 END"
EARNED_VS_HANDED_OUT_SQL = q.with_clean(f"""
SELECT coalesce(e.outlet, h.outlet) AS outlet, coalesce(e.item, h.merch_type) AS item,
       coalesce(e.reward_qty, 0) AS earned, coalesce(h.quantity, 0) AS handed_out,
       coalesce(e.reward_qty, 0) - coalesce(h.quantity, 0) AS gap
FROM (SELECT t.outlet, r.item, CAST(floor(({_T_ZERO}) / r.threshold) AS BIGINT) AS reward_qty
      FROM totals AS t JOIN rules AS r USING (outlet)) AS e
FULL JOIN ({_GTOTALS}) AS h ON h.outlet = e.outlet AND h.merch_type = e.item""")
GIVEAWAY_QUALITY_REPORT_SQL = f"""
WITH f AS (
  SELECT r.seq, coalesce(r.date, r.outlet, r.promo, r.merch_type, r.quantity) IS NULL AS blank,
         {q.MEASURE_QUANTITY} IS NULL AS bq, {q.ISO_DATE} IS NULL AS bd,
         r.outlet IS NULL AS no, r.merch_type IS NULL AS ng, g.outlet IS NULL AS ur
  FROM giveaway_reports AS r
  LEFT JOIN giveaway_rates AS g ON g.outlet = r.outlet AND g.merch_type = r.merch_type),
c AS (
  SELECT count(*) AS total, count(*) FILTER (WHERE blank) AS blank,
         count(*) FILTER (WHERE NOT blank AND bq) AS bad_quantity,
         count(*) FILTER (WHERE NOT blank AND bd) AS bad_date,
         count(*) FILTER (WHERE NOT blank AND no) AS null_outlet,
         count(*) FILTER (WHERE NOT blank AND ng) AS null_gift,
         count(*) FILTER (WHERE NOT blank AND ur) AS unrated,
         count(*) - count(DISTINCT seq) AS resent FROM f)
SELECT "check", CAST(rows AS BIGINT) AS rows FROM c
UNPIVOT (rows FOR "check" IN (total, blank, bad_quantity, bad_date, null_outlet, null_gift, unrated, resent))"""
BACKDATED_GIVEAWAYS_SQL = q.with_clean("""
SELECT outlet, CAST(count(*) FILTER (WHERE late > 7) AS BIGINT) AS backdated,
       CAST(count(*) FILTER (WHERE late < 0) AS BIGINT) AS future_dated, CAST(max(late) AS INTEGER) AS max_days_late
FROM (SELECT outlet, date_diff('day', date, CAST(received_at AS DATE)) AS late FROM gclean WHERE date IS NOT NULL) AS d
GROUP BY outlet HAVING count(*) FILTER (WHERE late > 7) > 0 OR count(*) FILTER (WHERE late < 0) > 0""")
STOCK_REORDER_ALERTS_SQL = q.with_clean(f"""
SELECT outlet, merch_type, initial_stock, used, remaining, remaining_share FROM (
  SELECT s.outlet, s.merch_type, s.initial_stock, coalesce(u.used, 0) AS used,
         s.initial_stock - coalesce(u.used, 0) AS remaining,
         CASE WHEN s.initial_stock > 0 THEN (s.initial_stock - coalesce(u.used, 0)) / s.initial_stock END
           AS remaining_share
  FROM opening_stock AS s LEFT JOIN (
    SELECT outlet, merch_type, sum(quantity) AS used FROM gclean GROUP BY outlet, merch_type) AS u
  ON u.outlet = s.outlet AND u.merch_type = s.merch_type) AS t
WHERE coalesce(remaining_share < {RESTOCK_SHARE}, used > 0)""")
GIFTS_BEFORE_EARNED_SQL = q.with_clean("""
SELECT outlet, item, min(received_at) AS first_at, count(*) AS hand_outs, max(excess) AS max_excess FROM (
  SELECT g.outlet, r.item, g.received_at,
         (SELECT sum(x.quantity) FROM gclean AS x
          WHERE x.outlet = g.outlet AND x.merch_type = g.merch_type AND x.received_at <= g.received_at)
         - greatest(0, floor(coalesce((SELECT sum(s.quantity) FROM clean AS s
             WHERE s.outlet = g.outlet AND s.unit = r.unit AND s.unit IN ('botol', 'dus')
               AND s.received_at <= g.received_at), 0) / r.threshold)) AS excess
  FROM gclean AS g JOIN rules AS r ON r.outlet = g.outlet AND r.item = g.merch_type) AS e
WHERE excess > 0 GROUP BY outlet, item""")
_NAME = "lower(regexp_replace(replace(outlet, chr(160), ' '), '^\\s+|\\s+$', '', 'g'))"
_REPAIRED = """(SELECT * REPLACE (CASE WHEN outlet IN (SELECT outlet FROM rule_docs) THEN outlet
    ELSE coalesce((SELECT min(k.name) FROM names AS k WHERE k.norm = {norm}), outlet) END AS outlet)
  FROM (SELECT DISTINCT ON (seq) * FROM main.{log}) AS l)"""
PROMOTION_SETTLEMENT_SQL = f"""
WITH names AS (SELECT {_NAME} AS norm, min(outlet) AS name FROM rule_docs GROUP BY 1 HAVING count(*) = 1),
sales_reports AS {_REPAIRED.format(norm=_NAME, log="sales_reports")},
giveaway_reports AS {_REPAIRED.format(norm=_NAME, log="giveaway_reports")},
gap AS ({EARNED_VS_HANDED_OUT_SQL})
SELECT g.outlet, g.item, g.earned, g.handed_out, greatest(g.gap, 0) AS owed,
       coalesce(s.initial_stock, 0) - g.handed_out AS in_stock,
       greatest(greatest(g.gap, 0) - greatest(coalesce(s.initial_stock, 0) - g.handed_out, 0), 0) AS to_buy
FROM gap AS g LEFT JOIN opening_stock AS s ON s.outlet = g.outlet AND s.merch_type = g.item"""

_LINE = """
SELECT outlet, item, {n} AS n, sum({n}) OVER (PARTITION BY item ORDER BY outlet ROWS UNBOUNDED PRECEDING) AS upto
FROM balance WHERE {n} > 0"""
STOCK_TRANSFER_PLAN_SQL = f"""
WITH settled AS ({PROMOTION_SETTLEMENT_SQL}),
balance AS (
  SELECT coalesce(p.outlet, s.outlet) AS outlet, coalesce(p.item, s.merch_type) AS item,
         CAST(greatest(coalesce(floor(p.in_stock - p.owed), s.initial_stock), 0) AS BIGINT) AS spare,
         CAST(coalesce(ceil(p.to_buy), 0) AS BIGINT) AS missing
  FROM settled AS p FULL JOIN opening_stock AS s ON s.outlet = p.outlet AND s.merch_type = p.item),
givers AS ({_LINE.format(n="spare")}), takers AS ({_LINE.format(n="missing")})
SELECT g.item, g.outlet AS from_outlet, t.outlet AS to_outlet,
       CAST(least(g.upto, t.upto) - greatest(g.upto - g.n, t.upto - t.n) AS BIGINT) AS quantity
FROM givers AS g JOIN takers AS t ON g.item = t.item AND g.upto - g.n < t.upto AND t.upto - t.n < g.upto"""
