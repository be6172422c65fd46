"""A small hand-made promotion that separates every variant.

Sales rows: sales that reach a threshold only together (1 and 2), overdrawn
stock (4), missing liters (5), an unparseable quantity (6), a blank row (7),
a fraction at an outlet without rules (8), an unknown unit (9) and a missing
outlet (10).  The outlet names and figures are made up for the tests.
"""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import re

from pyspark.sql import DataFrame, SparkSession

from promolens import schemas

T0 = dt.datetime(2025, 5, 10, 8, 0, 0)

SALES_ROWS = [
    (1, T0, "2025-05-01", "North", "dus", "2", "12"),
    (2, T0, "2025-05-03", "North", "dus", "2", "12"),
    (3, T0, "2025-05-02", "North", "botol", "7", "7"),
    (4, T0, "2025-05-04", "East", "botol", "120", "120"),
    (5, T0, "2025-05-05", "East", "dus", "1", None),
    (6, T0, "2025-05-09", "East", "botol", "3d", "7"),
    (7, T0, None, None, None, None, None),
    (8, T0, "2025-05-06", "West", "botol", "2.75", "2.75"),
    (9, T0, "2025-05-07", "North", "pack", "13", "13"),
    (10, T0, "2025-05-08", None, "botol", "4", "4"),
]

# outlet -> map-form rule document, in rule order.
RULE_DOCS = [
    ("North", '{"shirt": {"unit": "dus", "qty": 3}, "cloth": {"unit": "botol", "qty": 2}, '
              '"sticker": {"unit": "pack", "qty": 2}}'),
    ("East", '{"shirt": {"unit": "dus", "qty": 1}, "cap": {"unit": "dus", "qty": 4}, '
             '"keyring": {"unit": "botol", "qty": 1}}'),
    ("South", '{"cloth": {"unit": "botol", "qty": 2}}'),
]

# The same rules in list form, plus a second way to earn North's shirt.
RULE_LISTS = [
    ("North", ['{"reward": "shirt", "unit": "dus", "threshold": 3}',
               '{"reward": "cloth", "unit": "botol", "required_qty": 2}',
               '{"reward": "sticker", "unit": "pack", "threshold": 2}',
               '{"reward": "shirt", "unit": "botol", "threshold": 3}']),
    ("East", ['{"reward": "shirt", "unit": "dus", "threshold": 1}',
              '{"reward": "cap", "unit": "dus", "threshold": 4}',
              '{"reward": "keyring", "unit": "botol", "required_qty": 1}']),
    ("South", ['{"reward": "cloth", "unit": "botol", "threshold": 2}']),
]

BASELINES = [("North", 40, "10%"), ("South", 90, "3%")]

# Hand-outs at other outlets than the sales above: a gift given in two reports,
# one given beyond its stock, and one that is stocked and never given.
GIVEAWAY_ROWS = [
    (101, T0, "2025-06-03", "Harbor", "Buy 4L get 1 umbrella", "umbrella", "6"),
    (102, T0, "2025-06-04", "Harbor", "Buy 5L get 1 lamp", "lamp", "2"),
    (103, T0, "2025-06-10", "Mill", "Buy 7L get 1 towel", "towel", "11"),
    (104, T0, "2025-06-12", "Harbor", "Buy 4L get 1 umbrella", "umbrella", "3"),
]
RATES = [("Harbor", "umbrella", 4), ("Harbor", "lamp", 5), ("Mill", "towel", 7)]
STOCK = [("Harbor", "umbrella", 24), ("Mill", "towel", 8), ("Ridge", "lamp", 15)]


def sales_raw(spark: SparkSession, rows=None) -> DataFrame:
    return spark.createDataFrame(rows if rows is not None else SALES_ROWS, schemas.SALES_REPORTS)


def rule_docs(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(RULE_DOCS, schemas.RULE_DOCS)


def rule_lists(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(RULE_LISTS, schemas.RULE_LISTS)


def baselines(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(BASELINES, schemas.BASELINES)


def giveaways_raw(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(GIVEAWAY_ROWS, schemas.GIVEAWAY_REPORTS)


def rates(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(RATES, schemas.GIVEAWAY_RATES)


def stock(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(STOCK, schemas.OPENING_STOCK)


def rows(df: DataFrame) -> set[tuple]:
    return {tuple(r) for r in df.collect()}


def exchanges_of(df, column):
    """How many exchanges of the plan of ``df`` move ``column``."""
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        df.select("*").explain("formatted")  # an executed plan would be printed twice
    return sum(f"{column}#" in moved for moved in re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", text.getvalue()))
