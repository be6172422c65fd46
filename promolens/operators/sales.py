"""Sales totals per outlet and the tables built on them.

Every total is all-time: report dates are displayed and maximized but never
filter, so a back-dated report still counts.  Outlet names compare exactly;
a case or white-space variant is a separate outlet (see
``quality.unknown_outlet_reports`` for spotting them).

All per-outlet figures come from one aggregate, ``outlet_totals``.  Callers
select the columns they need and Catalyst prunes the aggregate expressions
nobody reads, so sharing the definition costs nothing.  The aggregate runs
map-side first (partial sums), so an outlet holding a large share of the log
is collapsed to one row per task before the shuffle.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from promolens.functions.labels import liters_label, whole
from promolens.functions.units import BOTTLE, CARTON, PACK_SIZE, exact_sum
from promolens.session import checkpoint_root


def outlet_totals(clean: DataFrame, pack_size: int = PACK_SIZE) -> DataFrame:
    """Per non-null outlet: liters, quantity, bottles, cartons, bottle
    equivalents, latest date, first seq and report count.

    Bottles and cartons sum the quantity of rows whose unit is exactly
    ``botol`` / ``dus``; other units count in neither.  ``quantity`` adds all
    units unconverted.  Sums over no values are 0, never NULL.
    """
    q = F.col("quantity")
    unit = F.col("unit")
    aggs = [
        exact_sum("liters_sold").alias("liters_sold"),
        exact_sum(q).alias("quantity"),
        exact_sum(F.when(unit == BOTTLE, q)).alias("bottles"),
        exact_sum(F.when(unit == CARTON, q)).alias("cartons"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("reports"),
    ]
    if "seq" in clean.columns:
        aggs.append(F.min("seq").alias("first_seq"))
    totals = clean.where(F.col("outlet").isNotNull()).groupBy("outlet").agg(*aggs)
    return totals.withColumn("bottle_equivalents", F.col("bottles") + pack_size * F.col("cartons"))


def sales_summary(clean: DataFrame) -> DataFrame:
    """Liters sold per non-null outlet: ``outlet, liters_sold``."""
    return outlet_totals(clean).select("outlet", "liters_sold")


def weekly_sales(clean: DataFrame) -> DataFrame:
    """Liters per outlet and report week: ``outlet, week, liters_sold``.

    ``week`` is the Monday on or before the report date.  Rows without an
    outlet or a date are left out; liters that are missing count 0.
    """
    dated = clean.where(F.col("outlet").isNotNull() & F.col("date").isNotNull())
    return dated.groupBy("outlet", F.trunc("date", "week").alias("week")).agg(exact_sum("liters_sold").alias("liters_sold"))


def attach_baseline(summary: DataFrame, baselines: DataFrame) -> DataFrame:
    """Add ``history_avg`` and ``growth`` by exact outlet; unknown outlets get NULLs."""
    return summary.join(baselines.select("outlet", "history_avg", "growth"), "outlet", "left")


def sales_summary_with_baseline(clean: DataFrame, baselines: DataFrame, whole_liters: bool = False) -> DataFrame:
    """``outlet, history_avg, liters_sold, growth``; growth is passed through as stored.

    With ``whole_liters`` the summed liters are truncated toward zero to a
    whole number after summing, as the dashboard table shows them.
    """
    s = sales_summary(clean)
    if whole_liters:
        s = s.withColumn("liters_sold", whole("liters_sold"))
    return attach_baseline(s, baselines).select("outlet", "history_avg", "liters_sold", "growth")


def volume_summary(clean: DataFrame) -> DataFrame:
    """``outlet, quantity, liters_sold``: quantity adds bottles and cartons unconverted."""
    return outlet_totals(clean).select("outlet", "quantity", "liters_sold")


def unit_totals(clean: DataFrame) -> DataFrame:
    """``outlet, bottles, cartons, bottle_equivalents, last_date``."""
    return outlet_totals(clean).select("outlet", "bottles", "cartons", "bottle_equivalents", "last_date")


def sales_series(summary: DataFrame) -> DataFrame:
    """Chart data: ``outlet, liters_sold, label`` in binary outlet order.

    The sort is a range-partitioned global sort, so it scales with the
    number of outlets instead of funnelling them into one task.
    """
    return summary.select("outlet", "liters_sold", liters_label("liters_sold").alias("label")).orderBy("outlet")


def quantity_by(clean: DataFrame, key: str = "unit") -> DataFrame:
    """Quantity per outlet and ``key`` (unit, or gift), NULL keys left out."""
    return (clean.where(F.col("outlet").isNotNull() & F.col(key).isNotNull())
            .groupBy("outlet", key).agg(exact_sum("quantity").alias("quantity")))


def reporting_outlets(clean: DataFrame) -> DataFrame:
    """Distinct outlet values in the log; a NULL outlet is one row of its own."""
    return clean.select("outlet").distinct()


def top_outlets(summary: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` outlets with most liters: ``rank, outlet, liters_sold``.

    Ties break by outlet in binary order.  ``limit`` after ``orderBy`` plans
    as a per-task top-n followed by one merge of n rows per task, so no task
    sees more than n rows of another; the rank window then runs over n rows.
    """
    top = summary.orderBy(F.col("liters_sold").desc(), F.col("outlet").asc()).limit(n)
    w = Window.orderBy(F.col("liters_sold").desc(), F.col("outlet").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "outlet", "liters_sold")


def period_baselines(clean: DataFrame, first_day: _dt.date, months: int = 3) -> DataFrame:
    """Average liters per month of each outlet over whole months: ``outlet, history_avg``.

    The period starts at ``first_day`` and lasts ``months`` months by report
    date.  A month without reports counts as 0 liters; the average is
    truncated to a whole number.  Outlets without a report in it give no row.
    """
    start = F.lit(first_day).cast("date")
    inside = (F.col("date") >= start) & (F.col("date") < F.add_months(start, months))
    return (clean.where(F.col("outlet").isNotNull() & inside).groupBy("outlet")
            .agg(whole(exact_sum("liters_sold") / months).alias("history_avg")))


def monthly_sales(clean: DataFrame, baselines: DataFrame) -> DataFrame:
    """Liters per outlet and report month beside the historical monthly average.

    Columns: outlet, month (first day), liters_sold, history_avg.  Rows
    without an outlet or a readable date are left out.
    """
    dated = clean.where(F.col("outlet").isNotNull() & F.col("date").isNotNull())
    monthly = (dated.groupBy("outlet", F.trunc("date", "month").alias("month"))
               .agg(exact_sum("liters_sold").alias("liters_sold")))
    return (monthly.join(baselines.select("outlet", "history_avg"), "outlet", "left")
            .select("outlet", "month", "liters_sold", "history_avg"))


def with_position(df: DataFrame, order_cols: Sequence[str], name: str = "position") -> DataFrame:
    """Number rows 1, 2, ... in the order of ``order_cols``, without one big task.

    ``orderBy`` range-partitions and sorts the rows; each sorted task then
    numbers its own rows, and a table with one row per task (its row count)
    gives every task the offset at which its numbers start.  Only that
    per-task table is windowed globally, so its size is bounded by the number
    of tasks, not by the number of rows.  The input is sorted once and
    checkpointed so both uses see the same partitioning.
    """
    ordered = df.orderBy(*order_cols).withColumn("_part", F.spark_partition_id())
    checkpoint_root(df.sparkSession)
    ordered = ordered.checkpoint(eager=True)
    local = Window.partitionBy("_part").orderBy(*order_cols)
    numbered = ordered.withColumn("_local", F.row_number().over(local))
    counts = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select("_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset"))
    return (numbered.join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.col("_offset") + F.col("_local")).cast("long"))
            .drop("_part", "_local", "_offset"))


def attach_by_position(summary: DataFrame, baselines: DataFrame) -> DataFrame:
    """Baseline values zipped onto the outlet-sorted summary by position, not by name.

    The n-th outlet of the sorted summary gets the history and growth of the
    n-th baseline row in outlet order; a summary longer than the baselines
    gets NULLs at the end.  ``baseline_outlet`` shows which row was attached,
    which makes a mislabelled row visible next to the keyed join.
    """
    s = with_position(summary.select("outlet", "liters_sold"), ["outlet"])
    b = with_position(baselines.select(F.col("outlet").alias("baseline_outlet"), "history_avg", "growth"),
                      ["baseline_outlet"])
    return (s.join(b, "position", "left")
            .select("position", "outlet", "history_avg", "liters_sold", "growth", "baseline_outlet"))
