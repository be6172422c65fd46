"""Mixing sources to target weights by pivotal dependent rounding.

Every source gets a target number of words.  A document's expected number of
copies is its source's target over its source's size; the whole part is taken
outright and the fraction is rounded so that the words of the source stay
fixed: two documents trade words until one of them is a whole copy or none,
and the other carries the rest on.  Blocks of documents do this side by side
and leave one undecided document each; those meet in the next round, until one
is left per source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from promolens.llm.common import WORD, read, stored, with_row_ids

WEIGHTS = (5, 2, 1)
MAX_COPIES = 3
BLOCK = 64  # documents that one fold rounds, on average
WHOLE = 1e-9

# One trade between the carried document a.cur and the next one x.  "gain" is
# what the carried one can take from x, "loss" what it can give; which happens
# is drawn so that either document's expected copies stay the same.
_GAIN = "least(a.cur.size * (1 - a.cur.p), x.size * x.p)"
_LOSS = "least(a.cur.size * a.cur.p, x.size * (1 - x.p))"
_DRAW = "(pmod(xxhash64(a.cur.doc_id, x.doc_id, {seed}L), 1000003) + 0.5D) / 1000003"
_TRADE = f"""
    CASE WHEN {_DRAW} * ({_GAIN} + {_LOSS}) < {_LOSS} THEN
        CASE WHEN a.cur.size * (1 - a.cur.p) <= x.size * x.p
             THEN named_struct('p', greatest(0D, x.p - {_GAIN} / x.size), 'carry', false, 'up', true)
             ELSE named_struct('p', a.cur.p + {_GAIN} / a.cur.size, 'carry', true, 'up', false) END
    ELSE
        CASE WHEN a.cur.size * a.cur.p <= x.size * (1 - x.p)
             THEN named_struct('p', x.p + {_LOSS} / x.size, 'carry', false, 'up', false)
             ELSE named_struct('p', a.cur.p - {_LOSS} / a.cur.size, 'carry', true, 'up', true) END
    END"""
# carry: the carried document stays undecided and x is settled; otherwise the reverse.
_FOLD = f"""
    aggregate(
        slice(items, 2, size(items)),
        named_struct('cur', items[0], 'done', cast(array() AS array<struct<doc_id: bigint, up: boolean>>)),
        (a, x) -> element_at(transform(array({_TRADE}), t -> named_struct(
            'cur', named_struct('size', if(t.carry, a.cur.size, x.size),
                                'doc_id', if(t.carry, a.cur.doc_id, x.doc_id), 'p', t.p),
            'done', array_append(a.done, named_struct('doc_id', if(t.carry, x.doc_id, a.cur.doc_id), 'up', t.up)))), 1))"""


def source_targets(sized: DataFrame, weights=WEIGHTS, max_copies: float = MAX_COPIES) -> DataFrame:
    """Words to take per source: source, n_docs, source_size, target.

    Sources in code-point order, null last, take ``weights`` in turn and share
    the size of all documents by them.  A target stops at ``max_copies`` times
    its source's size and the excess goes to the others by weight.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    totals = sized.groupBy("source").agg(F.count("*").alias("n_docs"), F.sum("size").alias("source_size"))
    weighted = totals.withColumn("weight", F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(order) - 1) % len(weights) + 1))
    cap = F.col("source_size") * float(max_copies)
    # Sources reach their cap in the order of cap / weight.  With the first k
    # capped, the rest share "level" words per unit of weight; it is highest
    # exactly when the right ones are capped.
    by_cap = Window.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last())
    before, everything = by_cap.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(before), F.lit(0.0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    return (weighted.withColumn("level", level).withColumn("level", F.max("level").over(everything))
            .select("source", "n_docs", "source_size", F.least(cap, F.col("weight") * F.col("level")).alias("target")))


def mix(docs: DataFrame, weights=WEIGHTS, max_copies: float = MAX_COPIES, seed: int = 0) -> DataFrame:
    """How often each document is taken: doc_id, size, source_size, target,
    copies, taken (= copies * size).

    Rows that repeat a doc_id are documents of their own.  Sizes are words; documents without words (null
    or empty text) are taken 0 times.  Null is a source of its own.  The words
    taken from a source differ from its target by at most half of one
    document.  The same input gives the same mix.
    """
    return _mix_rows(with_row_ids(docs), weights, max_copies, seed).drop("row_id")


def _mix_rows(rows: DataFrame, weights, max_copies: float, seed: int = 0) -> DataFrame:
    """The mix of ``with_row_ids``, with row_id."""
    sized = stored(rows.select("row_id", "row.doc_id", "row.source", F.coalesce(F.regexp_count("row.text", F.lit(WORD)), F.lit(0))
                               .cast("long").alias("size")), "document_sizes")
    targets = stored(source_targets(sized, weights, max_copies), "source_targets")
    same = sized["source"].eqNullSafe(targets["source"])
    rate = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    base = F.floor(rate + WHOLE)
    shares = sized.join(targets, same).select(
        "row_id", "doc_id", sized["source"], "size", "source_size", "target", "n_docs", base.alias("base"),
        F.greatest(rate - base, F.lit(0.0)).alias("p"))
    shares = stored(shares, "copy_shares")

    rest = shares.where(F.col("p") > WHOLE).select("source", "n_docs", F.struct(
        F.col("size").cast("double").alias("size"), F.col("row_id").alias("doc_id"), "p").alias("item"))
    most, settled, level = shares.agg(F.max("n_docs")).first()[0] or 0, [], 0
    while True:
        level += 1
        blocks = F.ceil(F.col("n_docs") / BLOCK)
        folded = (rest.withColumn("block", F.pmod(F.xxhash64("item.doc_id", F.lit(seed + level)), blocks))
                  .groupBy("source", "block").agg(F.first(blocks).alias("n_docs"),
                                                  F.sort_array(F.collect_list("item"), asc=False).alias("items"))
                  .select("source", "n_docs", F.expr(_FOLD.format(seed=seed + level)).alias("r")))
        folded = stored(folded, "rounded")
        settled.append(folded.select(F.inline("r.done")))
        rest = folded.select("source", "n_docs", F.col("r.cur").alias("item"))
        most = -(-most // BLOCK)
        if most <= 1:
            break
    settled.append(rest.select("item.doc_id", (F.col("item.p") >= 0.5).alias("up")))
    ups = settled[0]
    for part in settled[1:]:
        ups = ups.unionByName(part)
    ups = ups.where("up").select(F.col("doc_id").alias("row_id"), F.lit(1).alias("one"))
    return shares.join(ups, "row_id", "left").select(
        "row_id", "doc_id", "size", "source_size", "target", (F.col("base") + F.coalesce("one", F.lit(0))).alias("copies"),
    ).withColumn("taken", F.col("size") * F.col("copies"))


def take_mix(docs: DataFrame, weights=WEIGHTS, max_copies: float = MAX_COPIES) -> DataFrame:
    """The mixed corpus: every document as often as the mix takes it."""
    rows = with_row_ids(docs)
    taken = _mix_rows(rows, weights, max_copies).where("copies > 0").select("row_id", "copies")
    return (rows.join(taken, "row_id").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
            .select("row.*"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The mix of all documents."""
    return mix(read(spark, folder, "documents"))
