"""Unit arithmetic: bottles, cartons, liters and reward counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unit names exactly as the sales form writes them, and the carton size.
BOTTLE = "botol"      # one 1-liter bottle
CARTON = "dus"        # a carton of six bottles
PACK_SIZE = 6


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def liters_on_read(quantity: Column | str, unit: Column | str, pack_size: int = PACK_SIZE) -> Column:
    """Liters derived when a log has no liters column: x6 for cartons, x1 otherwise."""
    return _col(quantity) * F.when(_col(unit) == CARTON, F.lit(pack_size)).otherwise(F.lit(1))


def liters_on_submit(quantity: Column | str, unit: Column | str, pack_size: int = PACK_SIZE) -> Column:
    """Liters stamped by the sales form: x1 for bottles, x6 otherwise."""
    return _col(quantity) * F.when(_col(unit) == BOTTLE, F.lit(1)).otherwise(F.lit(pack_size))


def exact_sum(c: Column | str) -> Column:
    """Sum of a DOUBLE that does not depend on the order of the rows.

    Numbers of at most four decimals, up to a billion, are added as whole
    ten-thousandths; only what does not fit is added as DOUBLE.  So thirty
    times 0.1 is 3 however the rows are spread, and a floor taken of it holds.
    Sums over no values are 0.
    """
    x = _col(c)
    steps = F.round(x * 10_000)
    fits = (F.abs(x) <= 1e9) & (steps / 10_000 == x)
    return (F.coalesce(F.sum(F.when(fits, steps.cast("long"))), F.lit(0)) / F.lit(10_000.0)
            + F.coalesce(F.sum(F.when(~fits, x)), F.lit(0.0)))


def floor_div(total: Column | str, threshold: Column | str) -> Column:
    """floor(total / threshold) as BIGINT, rounding toward minus infinity.

    Thresholds are validated positive when rules load, so this never divides
    by zero.
    """
    return F.floor(_col(total) / _col(threshold)).cast("long")


def is_whole_at_least(c: Column | str, low: int = 1) -> Column:
    """True when the number is finite, whole and at least ``low``; NULL stays false."""
    x = _col(c)
    return F.coalesce(x.isNotNull() & ~F.isnan(x) & (x % 1 == 0) & (x >= low), F.lit(False))


def implied_liters(quantity: Column | str, liters_per_item: Column | str) -> Column:
    """Liters a hand-out stands for: gifts x liters per gift."""
    return _col(quantity) * _col(liters_per_item)


def report_date(date: Column | str, as_of=None) -> Column:
    """The report date, or the run date ``as_of`` (today when None) when empty."""
    run = F.lit(as_of).cast("date") if as_of is not None else F.current_date()
    return F.coalesce(_col(date), run)
