"""Data-quality views of the report logs: dirty-row counts of both logs,
unknown and variant outlet names, back-dated reports, liters that disagree
with quantity and unit, and cheap monitoring estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from promolens.functions.parsing import is_plain_number, parse_report_date
from promolens.functions.units import BOTTLE, CARTON
from promolens.operators.cleaning import GIVEAWAY_FIELDS, SALES_FIELDS

# The checks of the quality report, in report order.
QUALITY_CHECKS = ("total", "blank", "bad_quantity", "bad_liters", "bad_date", "null_outlet",
                  "unknown_outlet", "odd_unit", "resent")


def quality_flag_sums(raw: DataFrame) -> DataFrame:
    """Per outlet value (NULL one group): the number of rows failing each
    per-row check, plus ``_named``, its non-blank rows.

    The checks after ``blank`` count non-blank rows only.  Summing per outlet
    first collapses every outlet, however busy, to one row per task before
    the shuffle; whether an outlet is known is decided afterwards on these
    per-outlet rows instead of on every report.
    """
    return raw.groupBy("outlet").agg(*_flag_counts(F.lit(True)))


def _flag_counts(counted: F.Column) -> list[F.Column]:
    """The per-row checks over the rows that are ``counted``."""
    blank = F.coalesce(*[F.col(f) for f in SALES_FIELDS]).isNull()
    nb = ~blank

    def count_if(cond: F.Column) -> F.Column:
        return F.count(F.when(counted & cond, True))

    return [
        count_if(F.lit(True)).alias("total"),
        count_if(blank).alias("blank"),
        count_if(nb & ~is_plain_number("quantity")).alias("bad_quantity"),
        count_if(nb & ~is_plain_number("liters_sold")).alias("bad_liters"),
        count_if(nb & parse_report_date("date").isNull()).alias("bad_date"),
        count_if(nb & F.col("outlet").isNull()).alias("null_outlet"),
        count_if(nb).alias("_named"),
        count_if(nb & ~F.coalesce(F.col("unit").isin(BOTTLE, CARTON), F.lit(False))).alias("odd_unit"),
    ]


# What the rows of ``running_quality`` are about: an outlet, or a range of seq values.
RUNNING_KEY = ("_outlet", "_range")


def running_quality(raw: DataFrame) -> DataFrame:
    """The quality checks as one aggregate that a stream can keep.

    Each report counts once for its outlet and once for the range of ``seq``
    values that its own is in.  A range holds a bit for each value that has
    come, 4 KB for 32,768 of them, and so counts copies only once.
    """
    number = F.col("_number")
    twice = (raw.withColumn("_number", F.explode(F.array(F.lit(False), F.lit(True))))
             .withColumn("_outlet", F.when(~number, F.col("outlet")))
             .withColumn("_range", F.when(number, F.expr("bitmap_bucket_number(seq)"))))
    seqs = F.bitmap_count(F.bitmap_construct_agg(F.when(number, F.bitmap_bit_position("seq"))))
    return twice.groupBy(*RUNNING_KEY).agg(*_flag_counts(~number), seqs.alias("seqs"))


def _per_row_checks(per_outlet: DataFrame, known: DataFrame, *more: F.Column) -> DataFrame:
    """Global per-check sums from per-outlet sums, and ``more`` aggregates;
    ``unknown_outlet`` counts the non-blank rows of non-NULL outlets without a
    rule document."""
    flagged = per_outlet.join(known.select("outlet", F.lit(True).alias("_known")), "outlet", "left")
    unknown = F.when(F.col("outlet").isNotNull() & F.col("_known").isNull(), F.col("_named")).otherwise(0)
    per_row = [c for c in QUALITY_CHECKS if c not in ("resent", "unknown_outlet")]
    return flagged.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in per_row],
                       F.coalesce(F.sum(unknown), F.lit(0)).cast("long").alias("unknown_outlet"), *more)


def _as_rows(wide: DataFrame) -> DataFrame:
    """One-row table of counts -> one row per check, in report order."""
    return wide.unpivot([], list(QUALITY_CHECKS), "check", "rows").select("check", F.col("rows").cast("long"))


def data_quality_report(raw: DataFrame, known: DataFrame) -> DataFrame:
    """Dirty rows of the sales log by kind: ``check, rows``, all nine checks.

    Every stored row counts, resent copies included; ``resent`` is rows
    minus distinct seq values, the latter a scalar subquery evaluated once.
    """
    seqs = raw.select(F.count_distinct("seq")).scalar()
    wide = _per_row_checks(quality_flag_sums(raw), known)
    return _as_rows(wide.withColumn("resent", F.col("total") - seqs))


def quality_from_running(running: DataFrame, known: DataFrame) -> DataFrame:
    """``data_quality_report`` from the rows of ``running_quality``."""
    wide = _per_row_checks(running.withColumnRenamed("_outlet", "outlet"), known, F.coalesce(F.sum("seqs"), F.lit(0)).alias("_seqs"))
    return _as_rows(wide.withColumn("resent", F.col("total") - F.col("_seqs")))


def unknown_outlet_reports(clean: DataFrame, known: DataFrame) -> DataFrame:
    """Usable reports of outlets without a rule document, with a suggestion.

    ``outlet, reports, liters_sold, first_seq, suggested``.  ``suggested`` is
    the single known outlet equal to this name after no-break spaces become
    spaces, surrounding white space goes and case is folded; NULL when none
    or several match.
    """
    groups = clean.groupBy("outlet").agg(
        F.count(F.lit(1)).alias("reports"),
        F.coalesce(F.sum("liters_sold"), F.lit(0.0)).alias("liters_sold"),
        F.min("seq").alias("first_seq"))
    groups = groups.join(known.select("outlet"), "outlet", "left_anti")
    return _suggest(groups, known).select("outlet", "reports", "liters_sold", "first_seq", "suggested")


def _suggest(names: DataFrame, known: DataFrame) -> DataFrame:
    """``names`` with the single known outlet that each ``outlet`` likely means, or NULL."""
    # Known names whose normalized form is shared by no other known name;
    # counting per form and joining back keeps both steps hash-based.
    keyed_known = known.select(normalize_name("outlet").alias("_norm"), F.col("outlet").alias("suggested"))
    single = keyed_known.groupBy("_norm").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") == 1)
    norm_known = keyed_known.join(single.select("_norm"), "_norm", "left_semi")
    return names.withColumn("_norm", normalize_name("outlet")).join(norm_known, "_norm", "left").drop("_norm")


def unknown_names(log: DataFrame, known: DataFrame) -> DataFrame:
    """Each ``outlet`` of ``log`` that is not in ``known``, NULL included.

    An anti join would be moved below the distinct, and then compare every
    report instead of every name.
    """
    marked = known.select("outlet", F.lit(True).alias("_known"))
    return log.select("outlet").distinct().join(marked, "outlet", "left").where(F.col("_known").isNull()).select("outlet")


def _renamed(log: DataFrame, known: DataFrame) -> DataFrame:
    """Unknown outlet names of ``log`` and the known outlet each means: ``outlet, suggested``.

    Names without a suggestion stay in: a filter on it would be moved to the
    reports, and normalize the name of each.
    """
    return _suggest(unknown_names(log, known), known)


def repair_outlet_names(log: DataFrame, known: DataFrame) -> DataFrame:
    """``log`` with unknown outlet names replaced by the known outlet they
    mean (see ``unknown_outlet_reports``); names with no or several matches stay."""
    return (log.join(_renamed(log, known), "outlet", "left")
            .withColumn("outlet", F.coalesce("suggested", "outlet")).select(*log.columns))


SHARES = 16  # parts that the reports of one outlet are dealt into


def repaired_log(raw: DataFrame, known: DataFrame) -> DataFrame:
    """``raw`` without resent copies and with repaired outlet names.

    Copies share their outlet and seq.  So reports dealt out by outlet and a
    share of the seq values meet both their copies and the name of their
    outlet, and the log is exchanged once; a busy outlet is in several shares.

    The names of a part are few, so they are looked up in a hash table.  Copies
    are found by sorting on seq, which is faster than hashing whole reports and
    needs less memory.
    """
    share = F.coalesce(F.pmod(F.col("seq"), F.lit(SHARES)), F.lit(0)).cast("int")
    names = _renamed(raw, known).withColumn("_share", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))))
    dealt = raw.withColumn("_share", share).repartition("outlet", "_share").join(names.hint("shuffle_hash"), ["outlet", "_share"], "left")
    copies = Window.partitionBy("seq", "_share", *[c for c in raw.columns if c != "seq"]).orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    return (dealt.withColumn("_copy", F.count(F.lit(1)).over(copies)).where(F.col("_copy") == 1)
            .withColumn("outlet", F.coalesce("suggested", "outlet")).select(*raw.columns))


def normalize_name(c: str) -> F.Column:
    """Outlet name for fuzzy matching: NBSP -> space, trimmed, lower-cased."""
    spaced = F.regexp_replace(F.col(c), "\u00a0", " ")
    return F.lower(F.regexp_replace(spaced, r"^\s+|\s+$", ""))


def backdated_reports(clean: DataFrame, max_days: int = 7) -> DataFrame:
    """Per outlet (NULL is one group): reports dated more than ``max_days``
    before arrival, reports dated after arrival, and the largest delay.

    ``outlet, backdated, future_dated, max_days_late``; outlets with neither
    kind give no row.  Such reports still count in every total.
    """
    # Arrival day as the UTC calendar date of the instant, whatever the
    # session time zone (the logs store UTC wall time).
    arrival_day = F.date_from_unix_date(F.floor(F.unix_seconds("received_at") / 86400).cast("int"))
    dated = clean.where(F.col("date").isNotNull()).withColumn(
        "_late", F.datediff(arrival_day, F.col("date")))
    per = dated.groupBy("outlet").agg(
        F.count(F.when(F.col("_late") > max_days, True)).alias("backdated"),
        F.count(F.when(F.col("_late") < 0, True)).alias("future_dated"),
        F.max("_late").cast("int").alias("max_days_late"))
    return per.where((F.col("backdated") > 0) | (F.col("future_dated") > 0))


def approx_reporting_outlets(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """One row: a HyperLogLog++ estimate of distinct non-null outlets and the
    exact row count.  Fixed memory per task whatever the number of outlets."""
    return clean.agg(F.approx_count_distinct("outlet", rsd).cast("double").alias("outlets_estimate"),
                     F.count("outlet").alias("rows"))


def heavy_outlets(clean: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Outlets holding at least ``min_share`` of rows with an outlet: ``outlet, share``.

    Counts are combined map-side before the shuffle, so even an outlet with
    a third of the log reaches the exchange as one row per task.  The total
    is a scalar subquery over the same per-outlet counts, so the log is
    scanned and shuffled once (the subquery reuses the exchange).
    """
    counts = clean.where(F.col("outlet").isNotNull()).groupBy("outlet").agg(F.count(F.lit(1)).alias("_n"))
    total = counts.select(F.sum("_n")).scalar()
    return (counts.select("outlet", (F.col("_n") / total).alias("share"))
            .where(F.col("share") >= min_share))


def liters_mismatch_reports(clean: DataFrame, pack_size: int = 6) -> DataFrame:
    """Per outlet (NULL is one group), usable reports whose liters disagree
    with quantity and unit (x1 for ``botol``, x``pack_size`` for ``dus``).

    Only rows with a known unit and a usable liters value are checked.
    Columns: outlet, checked, mismatched, liters_reported, liters_expected
    (the two sums over the mismatched rows).  Outlets without a mismatch
    give no row; the reported liters still count in every total.
    """
    checked = clean.where(F.col("unit").isin(BOTTLE, CARTON) & F.col("liters_sold").isNotNull())
    expected = F.col("quantity") * F.when(F.col("unit") == CARTON, F.lit(pack_size)).otherwise(F.lit(1))
    off = F.abs(F.col("liters_sold") - expected) > 1e-9
    per = checked.groupBy("outlet").agg(
        F.count(F.lit(1)).alias("checked"),
        F.count(F.when(off, True)).alias("mismatched"),
        F.coalesce(F.sum(F.when(off, F.col("liters_sold"))), F.lit(0.0)).alias("liters_reported"),
        F.coalesce(F.sum(F.when(off, expected)), F.lit(0.0)).alias("liters_expected"))
    return per.where(F.col("mismatched") > 0)


# The checks of the giveaway quality report, in report order.
GIVEAWAY_QUALITY_CHECKS = ("total", "blank", "bad_quantity", "bad_date", "null_outlet", "null_gift", "unrated",
                           "resent")


def giveaway_quality_report(raw: DataFrame, rates: DataFrame) -> DataFrame:
    """Dirty rows of the giveaway log by kind: ``check, rows``, eight checks.

    ``total`` counts every stored row and ``blank`` the blank ones; the other
    per-row checks count non-blank rows: ``bad_quantity`` (gift count not a
    plain number), ``bad_date``, ``null_outlet``, ``null_gift`` and
    ``unrated`` (no liters-per-gift rate for the exact outlet and gift,
    NULLs included).  ``resent`` is rows minus distinct seq values.  Rows are
    first summed per (outlet, gift) pair, so the rate lookup sees one row per
    pair.
    """
    blank = F.coalesce(*[F.col(f) for f in GIVEAWAY_FIELDS]).isNull()
    nb = ~blank

    def count_if(cond: F.Column) -> F.Column:
        return F.count(F.when(cond, True))

    pairs = raw.groupBy("outlet", "merch_type").agg(
        F.count(F.lit(1)).alias("total"), count_if(blank).alias("blank"),
        count_if(nb & ~is_plain_number("quantity")).alias("bad_quantity"),
        count_if(nb & parse_report_date("date").isNull()).alias("bad_date"),
        count_if(nb & F.col("outlet").isNull()).alias("null_outlet"),
        count_if(nb & F.col("merch_type").isNull()).alias("null_gift"),
        count_if(nb).alias("_named"))
    rated = rates.select("outlet", "merch_type", F.lit(True).alias("_rated"))
    flagged = pairs.join(rated, ["outlet", "merch_type"], "left")
    unrated = F.when(F.col("_rated").isNull(), F.col("_named")).otherwise(0)
    per_row = [c for c in GIVEAWAY_QUALITY_CHECKS if c not in ("unrated", "resent")]
    seqs = raw.select(F.count_distinct("seq")).scalar()
    wide = flagged.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in per_row],
                       F.coalesce(F.sum(unrated), F.lit(0)).cast("long").alias("unrated"))
    wide = wide.withColumn("resent", F.col("total") - seqs)
    return (wide.unpivot([], list(GIVEAWAY_QUALITY_CHECKS), "check", "rows")
            .select("check", F.col("rows").cast("long")))
