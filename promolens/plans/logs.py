"""Jobs that type, view, audit and de-duplicate the report logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from promolens.operators import cleaning, quality
from promolens.plans import sql_parts as q
from promolens.plans.common import clean_giveaways, clean_sales, known, table
from promolens.session import work_folder
from promolens.sources.sinks import write_table


def clean_sales_log(spark: SparkSession, folder: str) -> DataFrame:
    """Typed sales log under the default policy (a usable quantity is required)."""
    return clean_sales(spark, folder, cleaning.REQUIRE_QUANTITY)


def clean_sales_log_require_both(spark: SparkSession, folder: str) -> DataFrame:
    """Typed sales log where a row needs usable quantity and liters."""
    return clean_sales(spark, folder, cleaning.REQUIRE_BOTH)


def clean_sales_log_require_none(spark: SparkSession, folder: str) -> DataFrame:
    """Typed sales log where only blank rows are dropped."""
    return clean_sales(spark, folder, cleaning.REQUIRE_NONE)


def clean_giveaway_log(spark: SparkSession, folder: str) -> DataFrame:
    """Typed giveaway log: blank rows and rows without a usable count go."""
    return clean_giveaways(spark, folder)


def write_clean_sales_log(spark: SparkSession, folder: str, out: str | None = None,
                          require=cleaning.REQUIRE_QUANTITY) -> DataFrame:
    """Parse the sales log once and store it typed, for pipelines that run
    many reports over the same log: they read typed, column-pruned Parquet
    instead of re-parsing the text measures and dates in every job.
    Returns the stored table."""
    out = out or work_folder(spark, "clean_sales_log")
    write_table(clean_sales(spark, folder, require), out)
    return spark.read.parquet(out)


def detail_report(spark: SparkSession, folder: str) -> DataFrame:
    """Transaction list with both measures as whole numbers."""
    return cleaning.detail_report(clean_sales(spark, folder))


# Outlet and unit of the per-outlet panel the filter job shows.
PANEL_OUTLET = "Bengkel Raya Sentosa"
PANEL_UNIT = "dus"


def filter_reports(spark: SparkSession, folder: str, outlet: str = PANEL_OUTLET,
                   unit: str = PANEL_UNIT) -> DataFrame:
    """Clean rows of one outlet and one unit, by exact equality."""
    return cleaning.filter_reports(clean_sales(spark, folder), outlet=outlet, unit=unit)


def localized_view(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned sales log under its localized display labels
    (Tanggal, Nama Toko, Unit, Qty, Liter)."""
    return cleaning.localized_view(clean_sales(spark, folder), "sales")


def localized_merchandise_view(spark: SparkSession, folder: str) -> DataFrame:
    """Outlet, unit and quantity of the cleaned sales log under the localized labels."""
    return cleaning.localized_view(clean_sales(spark, folder), "merchandise")


def localized_transactions_view(spark: SparkSession, folder: str) -> DataFrame:
    """Sales and hand-outs together under the localized labels: sales have no
    promotion text, hand-outs no liters."""
    both = cleaning.union_reports(clean_sales(spark, folder), clean_giveaways(spark, folder))
    return cleaning.localized_view(both, "transactions")


def parse_report_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Date text, parsed date and format for every distinct submission."""
    return cleaning.parse_report_dates(table(spark, folder, "sales_reports"))


def raw_log_view(spark: SparkSession, folder: str) -> DataFrame:
    """The sales log as stored, NULL text shown as empty."""
    return cleaning.raw_log_view(table(spark, folder, "sales_reports"))


def mixed_log(spark: SparkSession, folder: str) -> DataFrame:
    """Sales and giveaway logs in the shared seven-column worksheet shape."""
    return cleaning.mixed_log(table(spark, folder, "sales_reports"), table(spark, folder, "giveaway_reports"))


def resent_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Submissions that reached the sales log more than once."""
    return cleaning.resent_reports(table(spark, folder, "sales_reports"))


def dedup_sales_log(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the sales log with each submission once and return the written table."""
    out = out or work_folder(spark, "dedup_sales_log")
    write_table(cleaning.dedup_log(table(spark, folder, "sales_reports")), out)
    return spark.read.parquet(out)


def data_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Dirty-row counts of the sales log, nine checks."""
    return quality.data_quality_report(table(spark, folder, "sales_reports"), known(spark, folder))


def unknown_outlet_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Usable reports of outlets without rules, with a suggested known outlet."""
    return quality.unknown_outlet_reports(clean_sales(spark, folder), known(spark, folder))


def backdated_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Per outlet, reports dated over a week before arrival or after it."""
    return quality.backdated_reports(clean_sales(spark, folder))


def liters_mismatch_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Per outlet, usable reports whose liters disagree with quantity and unit."""
    return quality.liters_mismatch_reports(clean_sales(spark, folder))


def approx_reporting_outlets(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of distinct reporting outlets, for monitoring."""
    return quality.approx_reporting_outlets(clean_sales(spark, folder))


# Share of usable reports from which an outlet counts as heavy.
HEAVY_SHARE = 0.01


def approx_heavy_outlets(spark: SparkSession, folder: str, min_share: float = HEAVY_SHARE) -> DataFrame:
    """Outlets holding at least 1% of usable reports, with their share."""
    return quality.heavy_outlets(clean_sales(spark, folder), min_share)


CLEAN_SALES_LOG_SQL = q.CLEAN_SALES_LOG_SQL
CLEAN_SALES_LOG_REQUIRE_BOTH_SQL = (
    f"SELECT * FROM ({q.TYPED_SALES_LOG_SQL}) AS t WHERE quantity IS NOT NULL AND liters_sold IS NOT NULL")
CLEAN_SALES_LOG_REQUIRE_NONE_SQL = q.TYPED_SALES_LOG_SQL
CLEAN_GIVEAWAY_LOG_SQL = q.CLEAN_GIVEAWAY_LOG_SQL
DETAIL_REPORT_SQL = q.with_clean("""
SELECT seq, date, outlet, unit, CAST(trunc(quantity) AS BIGINT) AS quantity,
       CAST(trunc(liters_sold) AS BIGINT) AS liters_sold FROM clean""")
FILTER_REPORTS_SQL = q.with_clean(
    f"SELECT * FROM clean WHERE outlet = '{PANEL_OUTLET}' AND unit = '{PANEL_UNIT}'")
PARSE_REPORT_DATES_SQL = f"""
SELECT seq, date_text, date, CASE WHEN iso IS NOT NULL THEN 'iso' WHEN dmy IS NOT NULL THEN 'dmy' ELSE 'none' END AS format
FROM (SELECT seq, r.date AS date_text, {q.ISO_DATE} AS iso, {q.DMY_DATE} AS dmy, coalesce(iso, dmy) AS date
      FROM (SELECT DISTINCT ON (seq) * FROM sales_reports) AS r) AS p
"""
RAW_LOG_VIEW_SQL = """
SELECT seq, received_at, coalesce(date, '') AS date, coalesce(outlet, '') AS outlet, coalesce(unit, '') AS unit,
       coalesce(quantity, '') AS quantity, coalesce(liters_sold, '') AS liters_sold FROM sales_reports"""
MIXED_LOG_SQL = """
SELECT 'sales' AS kind, seq, received_at, date, outlet, unit, NULL::VARCHAR AS promo, NULL::VARCHAR AS merch_type,
       quantity, liters_sold FROM sales_reports
UNION ALL
SELECT 'giveaway', seq, received_at, date, outlet, NULL, promo, merch_type, quantity, NULL FROM giveaway_reports"""
RESENT_REPORTS_SQL = """
SELECT seq, count(*) AS copies, any_value(outlet) AS outlet, any_value(received_at) AS received_at
FROM sales_reports GROUP BY seq HAVING count(*) > 1"""
DEDUP_SALES_LOG_SQL = "SELECT DISTINCT ON (seq) * FROM sales_reports"
DATA_QUALITY_REPORT_SQL = f"""
WITH f AS (
  SELECT r.seq, coalesce(r.date, r.outlet, r.unit, r.quantity, r.liters_sold) IS NULL AS blank,
         {q.MEASURE_QUANTITY} IS NULL AS bq, {q.MEASURE_LITERS} IS NULL AS bl, {q.ISO_DATE} IS NULL AS bd,
         r.outlet IS NULL AS no, (r.outlet IS NOT NULL AND k.outlet IS NULL) AS uo,
         coalesce(r.unit NOT IN ('botol', 'dus'), true) AS ou
  FROM sales_reports AS r LEFT JOIN (SELECT DISTINCT outlet FROM rule_docs) AS k ON r.outlet = k.outlet),
c AS (
  SELECT count(*) AS total, count(*) FILTER (WHERE blank) AS blank,
         count(*) FILTER (WHERE NOT blank AND bq) AS bad_quantity,
         count(*) FILTER (WHERE NOT blank AND bl) AS bad_liters,
         count(*) FILTER (WHERE NOT blank AND bd) AS bad_date,
         count(*) FILTER (WHERE NOT blank AND no) AS null_outlet,
         count(*) FILTER (WHERE NOT blank AND uo) AS unknown_outlet,
         count(*) FILTER (WHERE NOT blank AND ou) AS odd_unit,
         count(*) - count(DISTINCT seq) AS resent FROM f)
SELECT "check", CAST(rows AS BIGINT) AS rows FROM c
UNPIVOT (rows FOR "check" IN (total, blank, bad_quantity, bad_liters, bad_date, null_outlet,
                              unknown_outlet, odd_unit, resent))"""
UNKNOWN_OUTLET_REPORTS_SQL = q.with_clean("""
, u AS (SELECT c.* FROM clean AS c WHERE c.outlet IS NULL OR c.outlet NOT IN (SELECT outlet FROM rule_docs)),
g AS (SELECT outlet, count(*) AS reports, coalesce(sum(liters_sold), 0) AS liters_sold, min(seq) AS first_seq
      FROM u GROUP BY outlet),
k AS (SELECT lower(regexp_replace(replace(outlet, chr(160), ' '), '^\\s+|\\s+$', '', 'g')) AS norm,
             count(*) AS n, min(outlet) AS cand FROM rule_docs GROUP BY 1)
SELECT g.outlet, CAST(g.reports AS BIGINT) AS reports, g.liters_sold, g.first_seq,
       CASE WHEN k.n = 1 THEN k.cand END AS suggested
FROM g LEFT JOIN k ON lower(regexp_replace(replace(g.outlet, chr(160), ' '), '^\\s+|\\s+$', '', 'g')) = k.norm""")
BACKDATED_REPORTS_SQL = q.with_clean("""
SELECT outlet, CAST(count(*) FILTER (WHERE late > 7) AS BIGINT) AS backdated,
       CAST(count(*) FILTER (WHERE late < 0) AS BIGINT) AS future_dated, CAST(max(late) AS INTEGER) AS max_days_late
FROM (SELECT outlet, date_diff('day', date, CAST(received_at AS DATE)) AS late FROM clean WHERE date IS NOT NULL) AS d
GROUP BY outlet HAVING count(*) FILTER (WHERE late > 7) > 0 OR count(*) FILTER (WHERE late < 0) > 0""")
LITERS_MISMATCH_REPORTS_SQL = q.with_clean("""
SELECT outlet, count(*) AS checked, count(*) FILTER (WHERE off) AS mismatched,
       coalesce(sum(liters_sold) FILTER (WHERE off), 0) AS liters_reported,
       coalesce(sum(expected) FILTER (WHERE off), 0) AS liters_expected
FROM (SELECT outlet, liters_sold, quantity * CASE WHEN unit = 'dus' THEN 6 ELSE 1 END AS expected,
             abs(liters_sold - quantity * CASE WHEN unit = 'dus' THEN 6 ELSE 1 END) > 1e-9 AS off
      FROM clean WHERE unit IN ('botol', 'dus') AND liters_sold IS NOT NULL) AS c
GROUP BY outlet HAVING count(*) FILTER (WHERE off) > 0""")
LOCALIZED_VIEW_SQL = q.with_clean("""
SELECT date AS "Tanggal", outlet AS "Nama Toko", unit AS "Unit", quantity AS "Qty", liters_sold AS "Liter"
FROM clean""")
LOCALIZED_MERCHANDISE_VIEW_SQL = q.with_clean("""
SELECT outlet AS "Nama Toko", unit AS "Unit", quantity AS "Qty" FROM clean""")
LOCALIZED_TRANSACTIONS_VIEW_SQL = q.with_clean("""
SELECT date AS "Tanggal", outlet AS "Nama Toko", NULL::VARCHAR AS "Promo", quantity AS "Qty", liters_sold AS "Liter" FROM clean
UNION ALL SELECT date, outlet, promo, quantity, NULL FROM gclean""")
