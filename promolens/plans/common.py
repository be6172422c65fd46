"""Table access shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from promolens.operators.cleaning import REQUIRE_QUANTITY, clean_giveaway_log, clean_sales_log
from promolens.sources.rules import known_outlets, load_rule_lists, load_rules
from promolens.sources.tables import read_table


def table(spark: SparkSession, folder: str, name: str, missing_ok: bool = False) -> DataFrame:
    return read_table(spark, folder, name, missing_ok=missing_ok)


def clean_sales(spark: SparkSession, folder: str, require=REQUIRE_QUANTITY) -> DataFrame:
    return clean_sales_log(table(spark, folder, "sales_reports"), require)


def clean_giveaways(spark: SparkSession, folder: str) -> DataFrame:
    return clean_giveaway_log(table(spark, folder, "giveaway_reports"))


def rules(spark: SparkSession, folder: str) -> DataFrame:
    return load_rules(table(spark, folder, "rule_docs"))


def rule_lists(spark: SparkSession, folder: str) -> DataFrame:
    return load_rule_lists(table(spark, folder, "rule_lists"))


def known(spark: SparkSession, folder: str) -> DataFrame:
    return known_outlets(table(spark, folder, "rule_docs"))
