"""Putting right what a shared sheet does to the reports in it.

Both forms write to one worksheet, and every submission writes the sheet anew
as a whole.  So hand-outs stand among sales, and reports sent at the same
moment can vanish.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolens.functions.units import exact_sum
from promolens.operators.cleaning import GIVEAWAY_FIELDS, SALES_FIELDS, drop_blank_rows

SHEET_FIELDS = ("date", "outlet", "promo", "merch_type", "unit", "quantity", "liters_sold")


def split_worksheet(sheet: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The sales reports, the hand-outs and the undecided rows of one worksheet.

    A sales report has a unit or liters and neither promotion nor gift, a
    hand-out the reverse; empty text counts as a value.  Blank rows are dropped.
    """
    rows = drop_blank_rows(sheet, SHEET_FIELDS)
    sold = F.coalesce("unit", "liters_sold").isNotNull()
    given = F.coalesce("promo", "merch_type").isNotNull()
    return (rows.where(sold & ~given).select(*SALES_FIELDS), rows.where(given & ~sold).select(*GIVEAWAY_FIELDS),
            rows.where(sold == given).select(*SHEET_FIELDS))


def sold_and_given(sales: DataFrame, giveaways: DataFrame) -> DataFrame:
    """Per non-null outlet of either clean log: ``outlet, sales_rows, liters_sold, hand_outs, gifts``."""
    sold = sales.select("outlet", F.lit(1).alias("s"), F.lit(0).alias("g"), "liters_sold", F.lit(None).cast("double").alias("gifts"))
    given = giveaways.select("outlet", F.lit(0).alias("s"), F.lit(1).alias("g"), F.lit(None).cast("double").alias("liters_sold"),
                             F.col("quantity").alias("gifts"))
    return sold.unionByName(given).where(F.col("outlet").isNotNull()).groupBy("outlet").agg(
        F.sum("s").alias("sales_rows"), exact_sum("liters_sold").alias("liters_sold"),
        F.sum("g").alias("hand_outs"), exact_sum("gifts").alias("gifts"))


def lost_reports(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Reports that an earlier export of the sheet holds more often than a later one.

    The five report fields, ``earlier`` and ``later`` (how often each export
    holds the row) and ``missing``.  Exports have no row ids, so rows are equal
    when all five texts are; NULL equals NULL.  Blank rows are ignored.
    """
    def counted(export: DataFrame, name: str) -> DataFrame:
        return drop_blank_rows(export, SALES_FIELDS).select(
            *SALES_FIELDS, *[F.lit(int(n == name)).alias(n) for n in ("earlier", "later")])

    both = counted(earlier, "earlier").unionByName(counted(later, "later")).groupBy(*SALES_FIELDS)
    return (both.agg(F.sum("earlier").alias("earlier"), F.sum("later").alias("later"))
            .withColumn("missing", F.col("earlier") - F.col("later")).where(F.col("missing") > 0))


def restored_log(later: DataFrame, lost: DataFrame) -> DataFrame:
    """The later export with every lost report as often as it is missing, without blank rows."""
    copies = lost.select(*SALES_FIELDS, F.explode(F.sequence(F.lit(1).cast("long"), "missing")).alias("_copy")).drop("_copy")
    return drop_blank_rows(later, SALES_FIELDS).select(*SALES_FIELDS).unionByName(copies)
