"""Joining documents by the Jaccard similarity of their word n-grams.

A size-aware join.  Rare n-grams come first in one order of all n-grams, and
two similar sets must share n-grams near the front.  Small sets are joined on
the pairs of n-grams at their fronts, which hardly ever agree by chance; for
large sets the pairs would be too many, so the lists of documents under single
n-grams are scanned.  The size that divides the two is where the estimated cost
of all pairs written and all list entries read is least.  Candidates are then
compared on their whole sets.

Documents with equal sets are one from the start, and links between the others
are kept as trees, so a large group of copies costs a row per document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from promolens.llm.blocks import (ANSWERS, answered, answers, block_text, by_bucket, in_blocks, pack_places, packed_rows,
                                  question_columns, settled, unpack_places)
from promolens.llm.common import TextBlock, partitions_for, read, spread, stored, with_row_ids
from promolens.llm.hashing import mixed, window_digests, word_bounds, word_digests

COUNTS = ("digests", "counts", "places")
TILE = 512  # documents of one list that are compared in one task with as many others
PAIR_COST = 50.0  # writing a pair of n-grams to the shuffle against comparing one list entry
SETS = ("doc_id bigint, n_shingles bigint, same binary, front array<bigint>, pair_front array<bigint>, "
        "shingles binary")


def shingle_sets(block: TextBlock, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams as (document number, digest), in that order.

    A-Z count as a-z.  A text with fewer than ``width`` words has its whole
    sequence as the only n-gram, one without words has none.
    """
    data = np.where((block.data >= 65) & (block.data <= 90), block.data | 32, block.data)
    starts, ends = word_bounds(data, block.bounds)
    words = word_digests(data, starts, ends)
    first = np.searchsorted(starts, block.bounds)
    owner = np.repeat(np.arange(len(block.ids)), np.diff(first))
    digests = mixed(window_digests(words, width))
    inside = owner[:len(digests)] == owner[width - 1:] if len(digests) else np.empty(0, dtype=bool)
    owners, digests = [owner[:len(digests)][inside]], [digests[inside]]
    for n in range(1, width):
        short = np.flatnonzero(np.diff(first) == n)
        if len(short):
            owners.append(short)
            digests.append(mixed(window_digests(words, n)[first[short]] + np.uint64(n)))
    owner, digests = np.concatenate(owners), np.concatenate(digests)
    order = np.lexsort((digests, owner))
    owner, digests = owner[order], digests[order]
    new = np.ones(len(owner), dtype=bool)
    new[1:] = (owner[1:] != owner[:-1]) | (digests[1:] != digests[:-1])
    return owner[new], digests[new]


def _fronts(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Every document's set in brief: its size, a digest of the whole set, and
    what is needed to find similar ones."""
    n_buckets, blocks = partitions_for(docs), in_blocks(docs)

    def count(table: pa.Table) -> pa.Table:
        number = table["block"][0].as_py()
        digests, counts = np.unique(shingle_sets(block_text(table), width)[1], return_counts=True)
        counts = np.minimum(counts, 65535).astype("<u2")
        return packed_rows([(b, number, digests[i].astype("<u4").tobytes(), counts[i].tobytes(), pack_places(i))
                            for b, i in by_bucket(digests, n_buckets)], *COUNTS)

    def frequencies(table: pa.Table) -> pa.Table:
        table, rows = settled(table, "digests")
        digests = [np.frombuffer(x, dtype="<u4") for x in table["digests"].to_pylist()]
        counts = np.concatenate([np.frombuffer(x, dtype="<u2") for x in table["counts"].to_pylist()])
        _, inverse = np.unique(np.concatenate(digests), return_inverse=True)
        total = np.bincount(inverse, weights=counts)[inverse]
        marks = np.where(total > 1, 1 + np.log2(total), 0).astype(np.uint8)
        for b, places, found in zip(table["block"].to_pylist(), table["places"].to_pylist(),
                                    np.split(marks, np.cumsum([len(d) for d in digests])[:-1])):
            if found.any():
                rows.append((b, unpack_places(places)[found > 0], found[found > 0]))
        return answers(rows)

    def summarise(table: pa.Table, common: pa.Table) -> pa.Table:
        if not table.num_rows:
            return sets.empty_table()
        block = block_text(table)
        owner, digests = shingle_sets(block, width)
        distinct, number = np.unique(digests, return_inverse=True)
        often = answered(common, len(distinct))[number].astype(np.int64)
        sizes = np.bincount(owner, minlength=len(block.ids))
        ends = np.cumsum(sizes)
        order = np.lexsort((digests, often, owner))
        rank = np.arange(len(owner)) - (ends - sizes)[owner]
        # Similar sets share their first n-gram within this many, and one more for the second.
        front = sizes - -(-percent * sizes // 100) + 1
        rows, seen = [], set()
        for k, (doc_id, n, end) in enumerate(zip(block.ids.tolist(), sizes.tolist(), ends.tolist())):
            own = digests[end - n:end]
            same = own.sum(dtype=np.uint64).tobytes() + mixed(own + np.uint64(1)).sum(dtype=np.uint64).tobytes() if n else None
            row = [doc_id, n, same, None, None, None]
            # Sets below this size are similar only if they are equal.
            if n * (100 - percent) >= percent and same not in seen:
                ordered = order[end - n:end][:front[k] + 1]
                shared = often[ordered] > 0
                if shared[:front[k]].any() or shared.sum() > 1:
                    keys = digests[ordered].view(np.int64)
                    single = keys[:front[k]][shared[:front[k]]]
                    row[3:] = [single.tolist(), keys[shared].tolist(), own[often[end - n:end] > 0].astype("<u8").tobytes()]
            seen.add(same)
            rows.append(row)
        return pa.Table.from_arrays([pa.array([r[c] for r in rows], t) for c, t in enumerate(sets.types)], schema=sets)

    sets = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("same", pa.binary()), ("front", pa.list_(pa.int64())),
                      ("pair_front", pa.list_(pa.int64())), ("shingles", pa.binary())])
    common = (blocks.groupBy("block").applyInArrow(count, question_columns(*COUNTS))
              .groupBy("bucket").applyInArrow(frequencies, ANSWERS))
    return blocks.groupBy("block").cogroup(common.groupBy("block")).applyInArrow(summarise, SETS)


def size_boundary(sets: DataFrame) -> int:
    """The largest size of a set that is joined on pairs.

    Costs are added up by size in steps of an eighth of an octave, so the
    driver sees a few hundred numbers at most.
    """
    step = F.floor(F.log2("n_shingles") * 8).alias("step")
    posts = sets.select(step, F.explode("front").alias("key")).groupBy("key", "step").agg(F.count("*").alias("n"))
    lists = posts.groupBy("key").agg(F.sum("n").alias("entries"))
    scanned = posts.join(lists, "key").groupBy("step").agg(F.sum(F.col("n") * F.col("entries")).alias("scanned"))
    pairs = F.size("pair_front") * (F.size("pair_front") - 1) / 2 * PAIR_COST
    written = sets.groupBy(step).agg(F.sum(pairs).alias("pairs"), F.max("n_shingles").alias("size"))
    costs = written.join(scanned, "step", "left").fillna(0).orderBy("step").collect()
    best, boundary = sum(c["scanned"] for c in costs), 0
    cost = best
    for c in costs:
        cost += c["pairs"] - c["scanned"]
        if cost < best:
            best, boundary = cost, c["size"]
    return boundary


def _lists(sets: DataFrame, percent: int) -> DataFrame:
    """Lists of documents that may be similar: (key, doc_id, n_shingles)."""
    boundary = size_boundary(sets)
    pairs = F.expr("flatten(transform(pair_front, (a, i) -> transform(slice(pair_front, i + 2, size(pair_front)), "
                   "b -> xxhash64(a, b))))")
    small = sets.where(F.col("n_shingles") <= boundary).select(F.explode(pairs).alias("key"), "doc_id", "n_shingles")
    # Small sets that a large one can be similar to stand in the lists as well.
    large = sets.where(F.col("n_shingles") * 100 >= boundary * percent).select(F.explode("front").alias("key"), "doc_id", "n_shingles")
    return stored(small.unionByName(large), "candidate_lists")


def _fewest_rows(lists: DataFrame) -> DataFrame:
    """Replace the lists that hang together by one list of all their documents
    wherever that sends fewer sets: near copies share many n-grams."""
    other = F.min("doc_id").over(Window.partitionBy("key"))
    whole = components(lists.select("doc_id", other.alias("other")).where("doc_id != other").distinct())
    lists = lists.withColumn("rows", F.ceil(F.count("*").over(Window.partitionBy("key")) / TILE))
    # Most documents may hang together, so they are counted in parts, and each document is told the result.
    part = spread("doc_id", partitions_for(lists)).alias("part")
    sent = lists.groupBy("doc_id").agg(F.sum("rows").alias("rows")).join(whole, "doc_id").select("doc_id", "component_id", part, "rows")
    sent = stored(sent, "list_rows")
    parts = sent.groupBy("component_id", "part").agg(F.count("*").alias("n"), F.sum("rows").alias("rows"))
    n = F.sum("n")
    merged = parts.groupBy("component_id").agg((n * F.ceil(n / TILE) <= F.sum("rows")).alias("merge"), F.collect_list("part").alias("parts"))
    whole = sent.join(merged.select("component_id", "merge", F.explode("parts").alias("part")), ["component_id", "part"])
    return lists.join(whole.select("doc_id", "component_id", "merge"), "doc_id").select(
        "merge", F.when(F.col("merge"), F.col("component_id")).otherwise(F.col("key")).alias("key"), "doc_id", "n_shingles").distinct()


def _groups(lists: DataFrame) -> DataFrame:
    """Cut long lists into tiles that meet in pairs: (merge, key, low, high, doc_id)."""
    key = Window.partitionBy("merge", "key")
    tiled = (lists.withColumn("tile", F.floor((F.row_number().over(key.orderBy("n_shingles", "doc_id")) - 1) / TILE))
             .withColumn("last", F.max("tile").over(key)))
    other = F.explode(F.sequence(F.lit(0).cast("long"), "last"))
    return tiled.withColumn("other", other).select(
        "merge", "key", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"), "doc_id")


def _linked(groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (doc_id, other) that join what is similar within each group."""
    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("doc_id")
        ids, n = table["doc_id"].to_numpy(), table["n_shingles"].to_numpy()
        own = [np.frombuffer(x, dtype="<u8") for x in table["shingles"].to_pylist()]
        row = np.repeat(np.arange(len(own)), [len(x) for x in own])
        _, column, count = np.unique(np.concatenate(own), return_inverse=True, return_counts=True)
        column_of = np.cumsum(count > 1) - 1
        row, column = row[count[column] > 1], column_of[column[count[column] > 1]]
        shared = np.zeros((len(ids), len(ids)), dtype=np.float32)
        for start in range(0, int((count > 1).sum()), 4096):
            now = (column >= start) & (column < start + 4096)
            part = np.zeros((len(ids), 4096), dtype=np.float32)
            part[row[now], column[now] - start] = 1
            shared += part @ part.T
        shared = shared.astype(np.int64)
        similar = 100 * shared >= percent * (n[:, None] + n[None] - shared)
        label, links = np.full(len(ids), -1), []
        for k in range(len(ids)):
            if label[k] < 0:
                reached = similar[k] & (label < 0)
                reached[k] = True
                edge = np.flatnonzero(reached)
                label[edge] = k
                while len(edge):
                    edge = np.flatnonzero(similar[edge].any(axis=0) & (label < 0))
                    label[edge] = k
        links = np.flatnonzero(label != np.arange(len(ids)))
        return pa.table({"doc_id": ids[links], "other": ids[label[links]]})

    return (groups.join(sets.select("doc_id", "n_shingles", "shingles"), "doc_id").groupBy("merge", "key", "low", "high")
            .applyInArrow(compare, "doc_id bigint, other bigint").distinct())


def components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id can reach: (doc_id, component_id).

    Every round takes the smallest label among neighbours and then that
    label's own label, so long chains shorten fast.
    """
    links = stored(links.unionByName(links.select(F.col("other").alias("doc_id"), F.col("doc_id").alias("other"))), "links")
    labels = stored(links.groupBy("doc_id").agg(F.least("doc_id", F.min("other")).alias("component_id")), "labels")
    while True:
        near = (links.join(labels.withColumnRenamed("doc_id", "other"), "other").groupBy("doc_id")
                .agg(F.min("component_id").alias("near")))
        new = labels.join(near, "doc_id").select("doc_id", "component_id", F.least("component_id", "near").alias("near"))
        jump = labels.select(F.col("doc_id").alias("near"), F.col("component_id").alias("far"))
        new = stored(new.join(jump, "near").select("doc_id", F.col("far").alias("component_id"),
                                                   (F.col("far") != F.col("component_id")).alias("changed")), "labels")
        labels = new.select("doc_id", "component_id")
        if new.where("changed").isEmpty():
            return labels


def similar_documents(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Groups of similar documents: doc_id, n_shingles, component_id.

    Two documents are linked when their sets of ``width`` words in a row have a
    Jaccard similarity of at least ``percent`` / 100; a component is what links
    reach, named by its smallest doc_id.  A document without words, null text
    included, is linked with nothing.  Rows that repeat a doc_id are documents
    of their own.
    """
    rows = with_row_ids(docs)
    found = _similar_rows(rows, width, percent)
    ids = rows.select("row_id", "row.doc_id")
    names = ids.select(F.col("row_id").alias("component_id"), F.col("doc_id").alias("name"))
    return (found.withColumnRenamed("doc_id", "row_id").join(ids, "row_id").join(names, "component_id")
            .select("doc_id", "n_shingles", F.col("name").alias("component_id")))


def _similar_rows(rows: DataFrame, width: int, percent: int) -> DataFrame:
    """The groups of ``with_row_ids``, with row ids for doc_ids."""
    docs = rows.select(F.col("row_id").alias("doc_id"), "row.text")
    sets = stored(_fronts(docs, width, percent), "shingle_sets")
    worded = sets.where("same IS NOT NULL").select("doc_id", "same")
    firsts = worded.join(worded.groupBy("same").agg(F.min("doc_id").alias("first")), "same").select("doc_id", "first")
    firsts = stored(firsts, "equal_sets")
    distinct = stored(sets.where("front IS NOT NULL").join(firsts.where("doc_id = first").select("doc_id"), "doc_id", "left_semi"),
                      "distinct_sets")
    found = components(_linked(_groups(_fewest_rows(_lists(distinct, percent))), distinct, percent)).withColumnRenamed("doc_id", "first")
    return (sets.select("doc_id", "n_shingles").join(firsts, "doc_id", "left")
            .withColumn("first", F.coalesce("first", "doc_id")).join(found, "first", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "first").alias("component_id")))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """One document of each group of near copies, the one with the smallest
    doc_id, with all its columns."""
    rows = with_row_ids(docs)
    first = _similar_rows(rows, width=5, percent=80).where("doc_id = component_id").select(F.col("doc_id").alias("row_id"))
    return rows.join(first, "row_id", "left_semi").select("row.*")


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Documents grouped by sets of 3 words in a row that agree to nine tenths."""
    return similar_documents(read(spark, folder, "documents"), width=3, percent=90)
