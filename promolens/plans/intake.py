"""Jobs that take form submissions into the logs.

Each intake job checks a batch of submissions once, appends the rejects with
their reason to a quarantine table and the accepted rows to a log table.  Both
are keyed by submission, so a batch taken in twice adds nothing; the returned
DataFrame reads back the whole log table.
"""

from __future__ import annotations

import datetime as _dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from promolens.operators import cleaning, giveaways, intake, rewards
from promolens.plans.common import known, rules, table
from promolens.plans.rewards import FLAT_STOCK, MERCHANDISE_LEDGER_SQL
from promolens.session import work_folder
from promolens.sources.bucketed import KeyedLog
from promolens.sources.sinks import append_new, publish
from promolens.sources.tables import table_path

# The run date given to submissions that left the date empty; fixed so that
# re-running an intake reproduces the same rows.
INTAKE_DATE = _dt.date(2025, 10, 1)


def _intake(spark: SparkSession, checked: DataFrame, accepted: DataFrame, name: str,
            out: str | None) -> DataFrame:
    out = out or work_folder(spark, name)
    checked.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        append_new(intake.rejects(checked), f"{out}/quarantine", "sub_id")
        append_new(accepted, f"{out}/log", "sub_id")
    finally:
        checked.unpersist()
    return spark.read.parquet(f"{out}/log")


def prepare_sales(spark: SparkSession, folder: str, as_of: _dt.date = INTAKE_DATE,
                  out: str | None = None) -> DataFrame:
    """Accepted sales submissions appended as sales log rows (rejects quarantined)."""
    checked = intake.check_sales_submissions(table(spark, folder, "submissions"), known(spark, folder))
    return _intake(spark, checked, intake.accepted_sales(checked, as_of), "sales_intake", out)


def prepare_giveaways(spark: SparkSession, folder: str, as_of: _dt.date = INTAKE_DATE,
                      out: str | None = None) -> DataFrame:
    """Accepted giveaway submissions appended as giveaway log rows (rejects quarantined)."""
    checked = intake.check_giveaway_submissions(table(spark, folder, "submissions"),
                                                table(spark, folder, "giveaway_rates"))
    return _intake(spark, checked, intake.accepted_giveaways(checked, as_of), "giveaway_intake", out)


def submission_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Every failing submission of either form with its first failing check."""
    return intake.submission_rejects(table(spark, folder, "submissions"), known(spark, folder),
                                     table(spark, folder, "giveaway_rates"))


def merge_into_table(spark: SparkSession, target: str, new_rows: DataFrame, initial: DataFrame,
                     key: str = "seq") -> None:
    """Upsert the log ``initial`` and ``new_rows`` into the table at ``target``.

    Stored rows win over the log, and the log wins over new rows.  Every merge
    appends what the table lacks of both, so a log that has grown since the
    last merge is caught up, and a repeated merge appends nothing.
    """
    log = KeyedLog(spark, target, initial, key)
    log.add(initial)
    log.add(new_rows)


def _merged(spark: SparkSession, folder: str, name: str, new_rows: DataFrame, target: str) -> DataFrame:
    """Keep the merged log at ``target``: the log ``name`` of ``folder``, of
    which only files that are new are read, and the rows of accepted submissions."""
    log = KeyedLog(spark, target, table(spark, folder, name))
    log.follow(table_path(folder, name))
    log.add(new_rows)
    return log.rows()


def merge_sales_log(spark: SparkSession, folder: str, as_of: _dt.date = INTAKE_DATE,
                    target: str | None = None) -> DataFrame:
    """The sales log with accepted sales submissions upserted by row id."""
    subs = table(spark, folder, "submissions")
    accepted = intake.prepare_sales(subs, known(spark, folder), as_of)
    return _merged(spark, folder, "sales_reports", intake.as_log_rows(accepted, subs), target or work_folder(spark, "merged_sales_log"))


def refresh_after_intake(spark: SparkSession, folder: str, as_of: _dt.date = INTAKE_DATE,
                         out: str | None = None) -> DataFrame:
    """Take in all waiting submissions and return the merchandise ledger over the merged log.

    Keeps the merged ``sales_log`` and ``giveaway_log`` under ``out`` and
    publishes ``ledger``, ``stock`` and ``rejects`` beside them.  Running it
    again with the same submissions adds nothing.
    """
    out = out or work_folder(spark, "refresh_after_intake")
    subs, rates = table(spark, folder, "submissions"), table(spark, folder, "giveaway_rates")
    sold = merge_sales_log(spark, folder, as_of, f"{out}/sales_log")
    accepted = intake.accepted_giveaways(intake.check_giveaway_submissions(subs, rates), as_of)
    given = _merged(spark, folder, "giveaway_reports", intake.as_log_rows(accepted, subs), f"{out}/giveaway_log")
    given = cleaning.clean_giveaway_log(given)
    publish({"ledger": rewards.merchandise_ledger(cleaning.clean_sales_log(sold), rules(spark, folder), FLAT_STOCK),
             "stock": giveaways.giveaway_stock(given, table(spark, folder, "opening_stock")),
             "rejects": submission_rejects(spark, folder)}, out)
    return spark.read.parquet(f"{out}/ledger")


_KNOWN = "(SELECT DISTINCT outlet FROM rule_docs)"
_SALES_REASON = f"""
CASE WHEN s.outlet IS NULL OR s.outlet NOT IN {_KNOWN} THEN 'unknown_outlet'
     WHEN s.unit IS NULL OR s.unit NOT IN ('botol', 'dus') THEN 'bad_unit'
     WHEN s.quantity IS NULL OR isnan(s.quantity) OR s.quantity <> floor(s.quantity) OR s.quantity < 1
       THEN 'bad_quantity' END"""
_GIVEAWAY_REASON = """
CASE WHEN s.outlet IS NULL OR s.outlet NOT IN (SELECT DISTINCT outlet FROM giveaway_rates) THEN 'unknown_outlet'
     WHEN r.liters_per_item IS NULL THEN 'unknown_gift'
     WHEN s.quantity IS NULL OR isnan(s.quantity) OR s.quantity <> floor(s.quantity) OR s.quantity < 1
       THEN 'bad_quantity' END"""
_SALES_CHECKED = f"SELECT s.*, {_SALES_REASON} AS reason FROM submissions AS s WHERE s.form = 'sales'"
_GIVEAWAY_CHECKED = f"""
SELECT s.*, r.liters_per_item, {_GIVEAWAY_REASON} AS reason FROM submissions AS s
LEFT JOIN giveaway_rates AS r ON r.outlet = s.outlet AND r.merch_type = s.merch_type WHERE s.form = 'giveaway'"""
_ACCEPTED_SALES = f"""
SELECT sub_id, coalesce(date, DATE '{INTAKE_DATE.isoformat()}') AS date, outlet, unit, quantity,
       quantity * CASE WHEN unit = 'botol' THEN 1 ELSE 6 END AS liters_sold
FROM ({_SALES_CHECKED}) AS c WHERE reason IS NULL"""
PREPARE_SALES_SQL = _ACCEPTED_SALES
PREPARE_GIVEAWAYS_SQL = f"""
SELECT sub_id, coalesce(date, DATE '{INTAKE_DATE.isoformat()}') AS date, outlet,
       'Buy ' || CAST(liters_per_item AS VARCHAR) || 'L get 1 ' || merch_type AS promo, merch_type, quantity
FROM ({_GIVEAWAY_CHECKED}) AS c WHERE reason IS NULL"""
SUBMISSION_REJECTS_SQL = f"""
SELECT sub_id, form, outlet, reason AS reject_reason FROM ({_SALES_CHECKED}) AS a WHERE reason IS NOT NULL
UNION ALL
SELECT sub_id, form, outlet, reason FROM ({_GIVEAWAY_CHECKED}) AS b WHERE reason IS NOT NULL"""
MERGE_SALES_LOG_SQL = f"""
WITH log AS (SELECT DISTINCT ON (seq) * FROM sales_reports),
acc AS ({_ACCEPTED_SALES})
SELECT * FROM log
UNION ALL
SELECT a.sub_id AS seq, s.received_at, strftime(a.date, '%Y-%m-%d') AS date, a.outlet, a.unit,
       CAST(CAST(trunc(a.quantity) AS BIGINT) AS VARCHAR) AS quantity,
       CAST(CAST(trunc(a.liters_sold) AS BIGINT) AS VARCHAR) AS liters_sold
FROM acc AS a JOIN submissions AS s USING (sub_id)
WHERE a.sub_id NOT IN (SELECT seq FROM log)"""
REFRESH_AFTER_INTAKE_SQL = f"""
WITH sales_reports AS ({MERGE_SALES_LOG_SQL.replace("FROM sales_reports", "FROM main.sales_reports")})
SELECT * FROM ({MERCHANDISE_LEDGER_SQL}) AS l"""
