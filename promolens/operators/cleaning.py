"""Typing and cleaning of the report logs, and plain views of them.

The sheet export stores every measure as text and keeps whatever the form or
a person typed.  Cleaning turns it into typed rows under one of three
policies, named by the measures a row must have:

* ``REQUIRE_QUANTITY`` (default): a row needs a usable quantity; a bad liters
  value becomes NULL, so the row earns gifts but adds no liters.
* ``REQUIRE_BOTH``: a row needs usable quantity and liters.
* ``REQUIRE_NONE``: only blank rows go; bad measures become NULL.

Resent copies of a submission (same ``seq``) are all kept: totals count what
the log holds.  ``dedup_log`` is the explicit way to drop them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from promolens.functions.labels import whole
from promolens.functions.parsing import (
    is_plain_number,
    parse_measure,
    parse_report_date,
    plain_number_value,
    report_date_format,
)
from promolens.functions.units import liters_on_read

SALES_FIELDS = ("date", "outlet", "unit", "quantity", "liters_sold")
GIVEAWAY_FIELDS = ("date", "outlet", "promo", "merch_type", "quantity")

REQUIRE_QUANTITY = ("quantity",)
REQUIRE_BOTH = ("quantity", "liters_sold")
REQUIRE_NONE: tuple[str, ...] = ()


def drop_blank_rows(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Drop rows in which every one of ``fields`` is NULL (row ids are not looked at)."""
    present = [f for f in fields if f in df.columns]
    return df.where(F.coalesce(*[F.col(f).cast("string") for f in present]).isNotNull())


def coerce_numeric(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Parse text measures to DOUBLE; anything but a plain decimal becomes NULL."""
    return df.withColumns({c: _measure(df, c)[1] for c in cols if c in df.columns})


def _measure(df: DataFrame, c: str) -> tuple[Column, Column]:
    """Whether the cell is usable, and its DOUBLE value where it is.  A column
    that is numeric already only has to be finite."""
    if isinstance(df.schema[c].dataType, T.NumericType):
        x = F.col(c).cast("double")
        usable = F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False))
        return usable, F.when(usable, x)
    return is_plain_number(c), parse_measure(c)


def _typed_measures(df: DataFrame, cols: Sequence[str], require: Sequence[str]) -> DataFrame:
    """Parse the measures ``cols``; rows whose required measures do not parse
    are dropped first, so those measures are shape-checked once per row."""
    required = [c for c in require if c in df.columns]
    for c in required:
        df = df.where(_measure(df, c)[0])
    text = {f.name for f in df.schema if isinstance(f.dataType, T.StringType)}
    return df.withColumns({c: plain_number_value(c) if c in required and c in text else _measure(df, c)[1]
                           for c in cols if c in df.columns})


def require_measures(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows missing any of the measures ``cols``."""
    return df.na.drop(subset=list(cols)) if cols else df


def ensure_liters(df: DataFrame, pack_size: int = 6) -> DataFrame:
    """Add liters from quantity and unit when the log has no liters column.

    Only an absent column is derived; NULL cells of a present column are not
    back-filled, because a NULL there means the typed value was unusable.
    """
    if "liters_sold" in df.columns:
        return df
    return df.withColumn("liters_sold", liters_on_read("quantity", "unit", pack_size))


def clean_sales_log(raw: DataFrame, require: Sequence[str] = REQUIRE_QUANTITY,
                    date_formats: tuple[str, ...] = ("iso",), pack_size: int = 6) -> DataFrame:
    """Typed, cleaned sales log.

    Output columns: seq, received_at (when the input has them), date DATE,
    outlet, unit, quantity DOUBLE, liters_sold DOUBLE.  Outlet and unit are
    kept exactly as typed.  Zero, negative and fractional quantities are kept.
    """
    # A blank row has no measures, so a policy that requires one drops it
    # anyway; only the lenient policy needs the explicit blank check.  Leaving
    # it out lets the scan skip report fields a job does not use.
    kept = raw if require else drop_blank_rows(raw, SALES_FIELDS)
    typed = _typed_measures(kept, ("quantity", "liters_sold"), require)
    typed = typed.withColumn("date", parse_report_date("date", date_formats))
    typed = ensure_liters(typed, pack_size)
    typed = require_measures(typed, [m for m in require if m not in raw.columns])
    ids = [c for c in ("seq", "received_at") if c in raw.columns]
    return typed.select(*ids, "date", "outlet", "unit", "quantity", "liters_sold")


def clean_giveaway_log(raw: DataFrame, date_formats: tuple[str, ...] = ("iso",)) -> DataFrame:
    """Typed giveaway log: blank rows and rows without a usable gift count go.

    Output columns: seq, received_at, date DATE, outlet, promo, merch_type,
    quantity DOUBLE (gifts).
    """
    # The gift count is required, which already rules out blank rows.
    typed = _typed_measures(raw, ("quantity",), ("quantity",)).withColumn("date", parse_report_date("date", date_formats))
    typed = require_measures(typed, ("quantity",))
    ids = [c for c in ("seq", "received_at") if c in raw.columns]
    return typed.select(*ids, "date", "outlet", "promo", "merch_type", "quantity")


def union_reports(log: DataFrame, new: DataFrame) -> DataFrame:
    """Append new reports to a log by column name; columns one side lacks are NULL."""
    return log.unionByName(new, allowMissingColumns=True)


# Display labels of the localized dashboards: Tanggal = date, Nama Toko =
# outlet name, Unit = unit, Qty = quantity, Liter = liters sold, Promo =
# promotion text.
LOCALIZED_LABELS = {"date": "Tanggal", "outlet": "Nama Toko", "unit": "Unit", "quantity": "Qty",
                    "liters_sold": "Liter", "promo": "Promo"}
LOCALIZED_VIEWS = {
    "sales": ("date", "outlet", "unit", "quantity", "liters_sold"),
    "merchandise": ("outlet", "unit", "quantity"),
    "transactions": ("date", "outlet", "promo", "quantity", "liters_sold"),
}


def localized_view(log: DataFrame, view: str = "sales") -> DataFrame:
    """One of the localized dashboard projections, with display labels.

    ``sales``: the five sales columns; ``merchandise``: outlet, unit and
    quantity (a plain projection, no reward math); ``transactions``: date,
    outlet, promo, quantity and liters (a log without ``promo`` shows NULL).
    """
    cols = [F.col(c) if c in log.columns else F.lit(None).cast("string") for c in LOCALIZED_VIEWS[view]]
    return log.select(*[c.alias(LOCALIZED_LABELS[n]) for c, n in zip(cols, LOCALIZED_VIEWS[view])])


def raw_log_view(raw: DataFrame) -> DataFrame:
    """The log exactly as stored, with NULL text cells shown as empty strings."""
    text_cols = [f.name for f in raw.schema.fields if f.dataType.simpleString() == "string"]
    return raw.na.fill("", subset=text_cols)


def mixed_log(sales_raw: DataFrame, giveaway_raw: DataFrame) -> DataFrame:
    """Both logs in the one seven-column worksheet shape both forms write to.

    A union by column name; columns one log lacks are NULL, and ``kind``
    tells the source.  Values stay as stored.
    """
    cols = ["kind", "seq", "received_at", "date", "outlet", "unit", "promo", "merch_type",
            "quantity", "liters_sold"]
    s = sales_raw.withColumn("kind", F.lit("sales"))
    g = giveaway_raw.withColumn("kind", F.lit("giveaway"))
    return union_reports(s, g).select(*cols)


def parse_report_dates(raw: DataFrame, formats: tuple[str, ...] = ("iso", "dmy")) -> DataFrame:
    """One row per distinct seq with its date text, the parsed date and the format used.

    ``format`` is ``iso``, ``dmy`` or ``none``; rows with ``none`` are the
    dates nobody can read.
    """
    # Copies of a seq are identical, so distinct (seq, date) pairs are one row
    # per seq; grouping on both keeps the aggregation hash-based and map-side.
    one = raw.select("seq", "date").distinct()
    return one.select("seq", F.col("date").alias("date_text"),
                      parse_report_date("date", formats).alias("date"),
                      report_date_format("date").alias("format"))


def filter_reports(df: DataFrame, outlet: str | None = None, unit: str | None = None,
                   merch_type: str | None = None) -> DataFrame:
    """Rows equal to every given value, exactly; a NULL cell never matches."""
    cond = F.lit(True)
    for name, value in (("outlet", outlet), ("unit", unit), ("merch_type", merch_type)):
        if value is not None:
            cond = cond & (F.col(name) == F.lit(value))
    return df.where(cond)


def detail_report(clean: DataFrame, whole_cols: Sequence[str] = ("quantity", "liters_sold")) -> DataFrame:
    """Transaction list with the named measures truncated to whole numbers."""
    cols = [whole(c).alias(c) if c in whole_cols else F.col(c)
            for c in ("quantity", "liters_sold")]
    return clean.select("seq", "date", "outlet", "unit", *cols)


def relabel(df: DataFrame, labels: dict[str, str] | Sequence[str]) -> DataFrame:
    """Rename columns by mapping, or by position when given a list of names."""
    if isinstance(labels, dict):
        return df.withColumnsRenamed(labels)
    return df.toDF(*labels)


def dedup_log(raw: DataFrame) -> DataFrame:
    """Each submission once: drop resent copies, which repeat a row exactly.

    Copies share their seq, so rows are dealt out by it first.  Few rows are
    copies: comparing them before that would hold nearly all rows of a file in
    the memory of one task and save little.
    """
    return raw.repartition("seq").distinct()


def resent_reports(raw: DataFrame) -> DataFrame:
    """Submissions that reached the log more than once, with their copy count.

    Copies of a seq are identical, so grouping by seq with its outlet and
    arrival time gives one group per seq.  Rows are dealt out by seq before they
    are counted (see ``dedup_log``).
    """
    return (raw.repartition("seq").groupBy("seq", "outlet", "received_at").agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1).select("seq", "copies", "outlet", "received_at"))
