"""Dashboards as jobs: several published tables from one read of a log.

A dashboard reads its log once and writes the cleaned rows as a snapshot
table beside its published tables; every published table is derived from
that snapshot, so all of them agree even when reports arrive during the
run, and a lost executor never sends the job back to a log that has grown
in the meantime.  The snapshot is typed, columnar Parquet, so each output
reads only the columns it needs; this measured several times faster than
caching the cleaned rows in memory.  The per-outlet aggregate is computed
once and checkpointed to the shared checkpoint folder, which cuts its
lineage before it feeds several outputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promolens.functions.labels import whole
from promolens.operators import cleaning, giveaways, rewards, sales
from promolens.plans import sql_parts as q
from promolens.plans.common import clean_giveaways, clean_sales, known, rules, table
from promolens.plans.rewards import FLAT_STOCK
from promolens.session import checkpoint_root, work_folder
from promolens.sources.sinks import publish, write_table
from promolens.sources.tables import read_table


def snapshot(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once as a Parquet table and return a DataFrame reading it."""
    write_table(df, path)
    return spark.read.schema(df.schema).parquet(path)


def sales_dashboard(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The admin dashboard: returns the sales table (whole liters with history
    and growth) and publishes the merchandise ledger, the detail list and the
    chart series beside it under ``out``.

    A missing log gives an empty sales table and empty published tables.
    """
    out = out or work_folder(spark, "sales_dashboard")
    raw = read_table(spark, folder, "sales_reports", missing_ok=True)
    # The arrival time feeds none of the published tables, so the snapshot leaves it out.
    clean = snapshot(spark, cleaning.clean_sales_log(raw).drop("received_at"), f"{out}/clean_log")
    checkpoint_root(spark)
    totals = sales.outlet_totals(clean).checkpoint(eager=True)
    summary = totals.select("outlet", "liters_sold")
    publish({
        "merchandise_ledger": rewards.ledger_from_totals(totals, rules(spark, folder), FLAT_STOCK),
        "detail_report": cleaning.detail_report(clean),
        "sales_series": sales.sales_series(summary),
    }, out)
    sales_table = sales.attach_baseline(summary.withColumn("liters_sold", whole("liters_sold")),
                                        table(spark, folder, "baselines"))
    return sales_table.select("outlet", "history_avg", "liters_sold", "growth")


def giveaway_dashboard(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The giveaway dashboard: estimated liters per outlet with a chart label,
    in outlet order; publishes the stock table and the priced detail under
    ``out``.  A missing log gives an empty result."""
    out = out or work_folder(spark, "giveaway_dashboard")
    raw = read_table(spark, folder, "giveaway_reports", missing_ok=True)
    clean = snapshot(spark, cleaning.clean_giveaway_log(raw), f"{out}/clean_log")
    rates = table(spark, folder, "giveaway_rates")
    checkpoint_root(spark)
    used = giveaways.used_by_pair(clean).checkpoint(eager=True)
    giveaways.check_rates(used, rates)
    publish({
        "giveaway_stock": giveaways.stock_from_used(used, table(spark, folder, "opening_stock")),
        "estimated_sales_detail": giveaways.estimated_sales_detail(clean, rates),
    }, out)
    return giveaways.with_liters_label(giveaways.estimated_from_used(used, rates))


def outlet_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """One line per outlet: liters, baseline, gifts earned and handed out, latest date.

    Outlets are those with a rule document or a usable sales report.  All the
    per-outlet pieces are keyed by outlet, so the planner joins them on one
    hash partitioning of the outlet key.
    """
    clean = clean_sales(spark, folder)
    totals = sales.outlet_totals(clean)
    # One pass over the per-outlet totals: each outlet's rules are joined to
    # its row and the earned gifts summed back per outlet, so the log is
    # scanned and shuffled once and every later join is on per-outlet rows.
    used = rewards.earned_from_totals(totals, rules(spark, folder), "cartons", how="left")
    per_outlet = used.groupBy("outlet", "liters_sold", "last_date").agg(
        F.sum(F.when(F.col("reward_qty") > 0, F.col("reward_qty"))).alias("gifts_earned"))
    handed = (clean_giveaways(spark, folder).where(F.col("outlet").isNotNull())
              .groupBy("outlet").agg(F.sum("quantity").alias("gifts_handed_out")))
    base = table(spark, folder, "baselines").select("outlet", "history_avg", "growth")
    card = (per_outlet.join(known(spark, folder), "outlet", "full")
            .join(base, "outlet", "left").join(handed, "outlet", "left"))
    return card.select(
        "outlet", F.coalesce("liters_sold", F.lit(0.0)).alias("liters_sold"), "history_avg", "growth",
        F.coalesce("gifts_earned", F.lit(0)).cast("long").alias("gifts_earned"),
        F.coalesce("gifts_handed_out", F.lit(0.0)).alias("gifts_handed_out"), "last_date")


SALES_DASHBOARD_SQL = q.with_clean("""
SELECT t.outlet, b.history_avg, CAST(trunc(t.liters_sold) AS BIGINT) AS liters_sold, b.growth
FROM totals AS t LEFT JOIN baselines AS b USING (outlet)""")
GIVEAWAY_DASHBOARD_SQL = q.with_clean("""
SELECT g.outlet, coalesce(sum(g.quantity * r.liters_per_item), 0) AS liters_sold,
       CAST(CAST(trunc(coalesce(sum(g.quantity * r.liters_per_item), 0)) AS BIGINT) AS VARCHAR) || ' L' AS label
FROM gclean AS g JOIN giveaway_rates AS r ON r.outlet = g.outlet AND r.merch_type = g.merch_type
WHERE g.outlet IS NOT NULL GROUP BY g.outlet ORDER BY g.outlet""")
OUTLET_SCORECARD_SQL = q.with_clean(f"""
, ledger AS (
  SELECT t.outlet, CAST(floor((CASE WHEN r.unit = 'botol' THEN t.bottles ELSE t.cartons END) / r.threshold) AS BIGINT) AS used
  FROM totals AS t JOIN rules AS r USING (outlet)),
earned AS (SELECT outlet, sum(used) AS gifts_earned FROM ledger WHERE used > 0 GROUP BY outlet),
handed AS (SELECT outlet, sum(quantity) AS gifts_handed_out FROM gclean WHERE outlet IS NOT NULL GROUP BY outlet),
o AS (SELECT outlet FROM rule_docs UNION SELECT outlet FROM totals)
SELECT o.outlet, coalesce(t.liters_sold, 0) AS liters_sold, b.history_avg, b.growth,
       CAST(coalesce(e.gifts_earned, 0) AS BIGINT) AS gifts_earned,
       coalesce(h.gifts_handed_out, 0) AS gifts_handed_out, t.last_date
FROM o LEFT JOIN totals AS t USING (outlet) LEFT JOIN baselines AS b USING (outlet)
LEFT JOIN earned AS e USING (outlet) LEFT JOIN handed AS h USING (outlet)""")
