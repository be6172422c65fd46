"""Running totals over keys that may hold a large part of all rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from promolens.session import checkpoint_root

_MERGE = {"sum": lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0)), "max": F.greatest}


def week_of(time: str) -> Column:
    """Number of the week that ``time`` falls in, counted since 1970; rows without a time are in a week before all others."""
    return F.coalesce(F.floor(F.unix_seconds(F.col(time)) / (7 * 86400)), F.lit(-(10 ** 12)))


def with_earlier(rows: DataFrame, keys: Sequence[str], order: Sequence[str],
                 totals: dict[str, tuple[str, Column]]) -> DataFrame:
    """``rows`` with the ``sum`` or ``max`` of a value over the earlier rows of the same keys.

    ``totals`` maps a new column to one of the two and the value.  Before the
    first row a sum is 0 and a maximum NULL.  The rows are sorted once over all
    tasks; each task adds up its own part, and what came before it follows from
    one row for each key and task, so no key has to fit a task.
    """
    checkpoint_root(rows.sparkSession)
    named = rows.withColumns({f"_{name}": value for name, (_, value) in totals.items()})
    parts = named.orderBy(*keys, *order).withColumn("_part", F.spark_partition_id()).checkpoint()
    how = {name: getattr(F, kind) for name, (kind, _) in totals.items()}
    before = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    whole = parts.groupBy(*keys, "_part").agg(*[how[name](f"_{name}").alias(f"_{name}") for name in totals])
    whole = whole.select(*[F.col(k).alias(f"_key_{k}") for k in keys], F.col("_part").alias("_key_part"),
                         *[how[name](f"_{name}").over(before).alias(f"_before_{name}") for name in totals])
    same = F.col("_part") == F.col("_key_part")
    for k in keys:
        same &= F.col(k).eqNullSafe(F.col(f"_key_{k}"))
    inside = Window.partitionBy(*keys, "_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (parts.withColumns({f"_own_{name}": how[name](f"_{name}").over(inside) for name in totals}).join(whole, same)
            .select(*rows.columns, *[_MERGE[kind](F.col(f"_own_{name}"), F.col(f"_before_{name}")).alias(name)
                                     for name, (kind, _) in totals.items()]))
