"""Live totals and intake with Structured Streaming.

Reports land as files in a log folder.  A stream reads the folder with the
log's declared schema and keeps running totals in Spark's state store:

* one row per outlet (sales) or per (outlet, gift) pair (giveaways), so the
  state grows with the number of outlets, never with the number of reports;
* no watermark: reports may be back-dated by weeks and must still count, so
  no outlet's total is ever closed or dropped.

A batch brings the new totals of the outlets it has reports of.  They go to a
versioned table, and the tables for readers (ledger, rewards, stock, ...) are
worked out from it for those outlets alone.  So rules, rates and stock apply to
totals and not to single reports, and when a stream starts again the tables are
first brought in line with the current ones, whether or not reports arrive.

Every table remembers the batch it was published for.  A batch that is run
again after a failure changes nothing that it had published before.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from promolens import schemas
from promolens.operators import cleaning, giveaways, intake, notices, quality, rewards, sales
from promolens.sources.versions import VersionedTable


def read_log_stream(spark: SparkSession, folder: str, schema=schemas.SALES_REPORTS,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of a log folder (subfolders included) with a
    declared schema.  New files are picked up in arrival order, however old
    they are next to the newest one: late reports count like any other."""
    reader = (spark.readStream.schema(schema).option("recursiveFileLookup", "true")
              .option("maxFileAge", "36500d"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """The latest version of a table that a live job keeps at ``path``."""
    return VersionedTable(spark, path, ["outlet"]).read()


def _run(agg: DataFrame, checkpoint: str, publish: Callable[[DataFrame, int], None], trigger: dict | None = None,
         name: str | None = None) -> StreamingQuery:
    """Start a query that hands the changed rows of ``agg`` to ``publish`` after every batch."""
    def kept(batch: DataFrame, epoch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            publish(batch, epoch_id)
        finally:
            batch.unpersist()

    writer = agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(kept)
    if trigger:
        writer = writer.trigger(**trigger)
    if name:
        writer = writer.queryName(name)
    return writer.start()


def _start(agg: DataFrame, key: Sequence[str], tables: dict[str, Callable[[DataFrame], DataFrame]], out: str,
           checkpoint: str, check: Callable[[DataFrame], None] | None = None, **kw) -> StreamingQuery:
    """Keep ``out/totals`` and the ``tables`` made from it current.

    Each of ``tables`` is a function of the totals whose rows belong to an
    outlet each; it is published as ``out/<name>``.  ``check`` may refuse the
    changed totals of a batch.
    """
    spark = agg.sparkSession
    totals = VersionedTable(spark, f"{out}/totals", key)
    made = [(VersionedTable(spark, f"{out}/{name}", ["outlet"]), make) for name, make in tables.items()]
    if totals.state() is not None:
        for table, make in made:
            table.replace(make(totals.read()), totals.batch())

    def publish(batch: DataFrame, epoch_id: int) -> None:
        if check:
            check(batch)
        totals.update(batch.select(*key), batch, epoch_id)
        outlets = batch.select("outlet").distinct()

        def of_changed(rows: DataFrame) -> DataFrame:
            return rows.join(outlets.toDF("_changed"), F.col("outlet").eqNullSafe(F.col("_changed")), "left_semi")

        for table, make in made:
            if table.state() is None:
                table.replace(make(totals.read()), epoch_id)
            else:
                table.update(outlets, of_changed(make(of_changed(totals.read()))), epoch_id)

    return _run(agg, checkpoint, publish, **kw)


def running_outlet_totals(log_stream: DataFrame) -> DataFrame:
    """Running per-outlet totals (liters, bottles, cartons, latest date, ...)
    of the default-cleaned sales log stream."""
    return sales.outlet_totals(cleaning.clean_sales_log(log_stream))


def start_live_sales(log_stream: DataFrame, out: str, checkpoint: str, **kw) -> StreamingQuery:
    """Keep liters per outlet current: publishes ``out/sales`` (outlet, liters_sold)."""
    return _run(_liters(running_outlet_totals(log_stream)), checkpoint,
                _updates(VersionedTable(log_stream.sparkSession, f"{out}/sales", ["outlet"])), **kw)


def _updates(table: VersionedTable) -> Callable[[DataFrame, int], None]:
    """Publish the changed rows of an aggregate as they are."""
    return lambda batch, epoch_id: table.update(batch.select(*table.key), batch, epoch_id)


def _liters(totals: DataFrame) -> DataFrame:
    return totals.select("outlet", "liters_sold")


def start_live_ledger(log_stream: DataFrame, rules: DataFrame, out: str, checkpoint: str,
                      procured: int = 50, **kw) -> StreamingQuery:
    """Keep the merchandise ledger current in ``out/ledger``; the current rules
    apply to the running totals, so all history counts under them."""
    return _start(running_outlet_totals(log_stream).select("outlet", "bottles", "cartons", "last_date"), ["outlet"],
                  {"ledger": lambda totals: rewards.ledger_from_totals(totals, rules, procured)}, out, checkpoint, **kw)


def start_live_rewards(log_stream: DataFrame, rules: DataFrame, out: str, checkpoint: str, **kw) -> StreamingQuery:
    """Keep gifts earned per outlet and rule current in ``out/rewards`` (zero counts kept)."""
    return _start(running_outlet_totals(log_stream).select("outlet", "bottles", "cartons"), ["outlet"],
                  {"rewards": lambda totals: rewards.rewards_from_totals(totals, rules)}, out, checkpoint, **kw)


def start_live_sales_tables(log_stream: DataFrame, rules: DataFrame, out: str, checkpoint: str,
                            procured: int = 50, **kw) -> StreamingQuery:
    """Keep the sales table, the merchandise ledger and the rewards current
    from one running aggregate: one state store and one pass over each batch
    of reports feed ``out/sales``, ``out/ledger`` and ``out/rewards``."""
    return _start(running_outlet_totals(log_stream), ["outlet"], {
        "sales": _liters,
        "ledger": lambda totals: rewards.ledger_from_totals(totals, rules, procured),
        "rewards": lambda totals: rewards.rewards_from_totals(totals, rules)}, out, checkpoint, **kw)


def running_gifts_used(giveaway_stream: DataFrame) -> DataFrame:
    """Running gifts handed out per (outlet, merch_type) of the cleaned giveaway stream."""
    return giveaways.used_by_pair(cleaning.clean_giveaway_log(giveaway_stream))


def start_live_giveaway_stock(giveaway_stream: DataFrame, stock: DataFrame, out: str, checkpoint: str,
                              **kw) -> StreamingQuery:
    """Keep stock left per outlet and gift current in ``out/stock``, stock never handed out included."""
    return _start(running_gifts_used(giveaway_stream), ["outlet", "merch_type"],
                  {"stock": lambda used: giveaways.stock_from_used(used, stock)}, out, checkpoint, **kw)


def start_live_estimated_sales(giveaway_stream: DataFrame, rates: DataFrame, out: str, checkpoint: str,
                               **kw) -> StreamingQuery:
    """Keep liters implied by hand-outs current in ``out/estimates``.  A batch
    bringing a gift without a rate stops the stream with ``UnratedGiveawayError``."""
    return _start(running_gifts_used(giveaway_stream), ["outlet", "merch_type"],
                  {"estimates": lambda used: giveaways.estimated_from_used(used, rates)}, out, checkpoint,
                  check=lambda used: giveaways.check_rates(used, rates), **kw)


def start_live_reward_notices(log_stream: DataFrame, rules: DataFrame, out: str, checkpoint: str,
                              trigger: dict | None = None) -> StreamingQuery:
    """Notify outlets of newly earned gifts as reports arrive, once each.

    Appends ``outlet, item, total_gifts, new_gifts, earned_at`` to
    ``out/notices`` (see ``read_notices``) and remembers in ``out/seen`` what
    each outlet has sold and the most gifts it has had.  Both are written before
    the batch counts as done, the notices first, in a folder of their batch: a
    batch that is run again replaces its own notices or finds all done.
    """
    spark = log_stream.sparkSession
    seen = VersionedTable(spark, f"{out}/seen", ["outlet"])

    def notify(batch: DataFrame, epoch_id: int) -> None:
        if seen.batch() >= epoch_id:
            return
        before = spark.createDataFrame([], notices.SEEN) if seen.state() is None else seen.read()
        clean, folder = cleaning.clean_sales_log(batch), f"{out}/notices/batch={epoch_id}"
        weeks = notices.weekly_amounts(clean).persist(StorageLevel.MEMORY_AND_DISK)
        weekly = notices.weekly_notices(clean, weeks, rules, before).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            notices.new_notices(weekly).write.mode("overwrite").parquet(folder)
            after = notices.seen_after(weeks, spark.read.parquet(folder), before)
            seen.update(after.select("outlet"), after, epoch_id)
        finally:
            weekly.unpersist()
            weeks.unpersist()

    writer = log_stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(notify)
    return (writer.trigger(**trigger) if trigger else writer).start()


def read_notices(spark: SparkSession, out: str) -> DataFrame:
    """All notices given so far."""
    return spark.read.parquet(f"{out}/notices").drop("batch")


def start_live_quality_counts(log_stream: DataFrame, out: str, checkpoint: str, **kw) -> StreamingQuery:
    """Keep what the data-quality report is made of current in ``out``.

    One aggregate holds the per-row checks of each outlet and which ``seq``
    values have come, a bit each, so all counts are those of the same batch.
    ``quality_counts_table`` sets them against the current outlet catalog.
    """
    return _run(quality.running_quality(log_stream), checkpoint,
                _updates(VersionedTable(log_stream.sparkSession, out, quality.RUNNING_KEY)), **kw)


def quality_counts_table(spark: SparkSession, out: str, known: DataFrame) -> DataFrame:
    """The data-quality report from the table that ``start_live_quality_counts`` keeps."""
    return quality.quality_from_running(VersionedTable(spark, out, quality.RUNNING_KEY).read(), known)


def start_ingest(submission_stream: DataFrame, known: DataFrame, accepted_out: str, quarantine_out: str,
                 checkpoint: str, as_of: _dt.date | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Validate sales submissions as they arrive and append accepted rows.

    Each micro-batch is checked against the static outlet catalog; accepted
    rows go to ``accepted_out`` and rejects, with their reason, to
    ``quarantine_out``.  Both are written under a per-batch folder
    (``batch=<id>``) replaced on replay, so a restart after a failure never
    adds a submission twice and never loses one.  This folder is separate
    from logs appended in batch.
    """
    def write(batch: DataFrame, epoch_id: int) -> None:
        checked = intake.check_sales_submissions(batch, known).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            intake.accepted_sales(checked, as_of).write.mode("overwrite").parquet(f"{accepted_out}/batch={epoch_id}")
            intake.rejects(checked).write.mode("overwrite").parquet(f"{quarantine_out}/batch={epoch_id}")
        finally:
            checked.unpersist()

    writer = (submission_stream.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
              .foreachBatch(write))
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def read_ingested(spark: SparkSession, accepted_out: str) -> DataFrame:
    """Rows appended by ``start_ingest`` (the batch folder column dropped)."""
    return spark.read.parquet(accepted_out).drop("batch")
