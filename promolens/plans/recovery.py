"""Jobs that put right what a shared worksheet does to the reports in it."""

from __future__ import annotations

from pyspark.sql import DataFrame

from promolens.operators import cleaning, recovery
from promolens.session import work_folder
from promolens.sources.sinks import publish


def split_shared_worksheet(sheet: DataFrame, out: str | None = None) -> DataFrame:
    """Sales and hand-outs per outlet of a worksheet that both forms write to.

    The separated logs are published under ``out`` as ``sales_log`` and
    ``giveaway_log``; rows that could be either count nowhere and go to
    ``undecided``.
    """
    out, spark = out or work_folder(sheet.sparkSession, "shared_worksheet"), sheet.sparkSession
    publish(dict(zip(("sales_log", "giveaway_log", "undecided"), recovery.split_worksheet(sheet))), out)
    return recovery.sold_and_given(cleaning.clean_sales_log(spark.read.parquet(f"{out}/sales_log")),
                                   cleaning.clean_giveaway_log(spark.read.parquet(f"{out}/giveaway_log")))


def restore_lost_reports(earlier: DataFrame, later: DataFrame, out: str | None = None) -> DataFrame:
    """Reports that vanished between two exports of the sheet; the log with
    them in it again is published under ``out`` as ``restored_log``."""
    spark, out = earlier.sparkSession, out or work_folder(earlier.sparkSession, "lost_reports")
    publish({"lost": recovery.lost_reports(earlier, later)}, out)
    lost = spark.read.parquet(f"{out}/lost")
    publish({"restored_log": recovery.restored_log(later, lost)}, out)
    return lost
