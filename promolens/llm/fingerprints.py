"""Near copies by 64-bit fingerprints that differ in few bits.

A fingerprint holds the majority of each bit over the digests of a text's
n-grams, so texts with most n-grams in common differ in few bits of it.

Fingerprints are described by a table of their distances to reference
fingerprints.  Two that differ in k bits have distances that differ by k at
most, so the largest difference over some random references discards nearly all
pairs, and the few others are compared bit by bit.

To bring only promising pairs together at all, every random reference comes
with variants that have one section of their bits turned around.  Its distance
against a variant's tells how far a fingerprint is from it in that section
alone.  Fingerprints that differ in 3 bits agree in at least two of the five
sections, and so in these distances: those of any two sections are a key under
which pairs meet.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promolens.llm.common import read, stored
from promolens.llm.hashing import mixed
from promolens.llm.near_copies import components

SEED = 42
DISTANCE = 3
SECTIONS = DISTANCE + 2
REFERENCES = np.random.default_rng(7).integers(0, 1 << 64, 8, dtype=np.uint64)
GROUP = 4096  # fingerprints under one key that are compared in one go
KEYED = pa.schema([("key", pa.int64()), ("fingerprint", pa.int64())])
LINKS = pa.schema([("key", pa.int64()), ("doc_id", pa.int64()), ("other", pa.int64())])


def _majorities(texts: list[bytes | None], width: int) -> np.ndarray:
    """The fingerprint of each text."""
    digest, digests, sizes = xxhash.xxh64_intdigest, [], []
    for text in texts:
        words = (text or b"").lower().split()  # bytes: A-Z and ASCII blanks only
        line = b" ".join(words)
        ends = np.cumsum([len(w) + 1 for w in words], dtype=np.int64) - 1
        starts = np.append(0, ends + 1)[:max(len(words) - width + 1, min(len(words), 1))]
        ends = ends[width - 1:] if len(words) >= width else ends[-1:]
        digests.append(np.fromiter((digest(line[a:b], SEED) for a, b in zip(starts.tolist(), ends.tolist())), np.uint64, len(starts)))
        sizes.append(len(starts))
    sizes, found = np.array(sizes), np.zeros(len(texts), dtype=np.uint64)
    some = np.flatnonzero(sizes)
    if len(some):
        bits = np.unpackbits(np.concatenate(digests).astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones = np.add.reduceat(bits, (np.cumsum(sizes) - sizes)[some], axis=0, dtype=np.int64)
        found[some] = np.packbits(2 * ones > sizes[some, None], axis=1, bitorder="little").view("<u8").ravel()
    return found


def fingerprints(docs: DataFrame, width: int = 3) -> DataFrame:
    """(doc_id, fingerprint as a signed 64-bit number) for each row of ``docs``.

    A bit is set if it is in over half of the XXH64 digests of the text's
    n-grams of ``width`` words, repeated ones included.  A-Z count as a-z.  A
    text with fewer words is one n-gram; without words, null included, the
    fingerprint is 0.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = batch.column(1).cast(pa.large_binary())
            ends = np.cumsum(np.diff(np.frombuffer(text.buffers()[1], np.int64, len(text) + 1 + text.offset)[text.offset:]))
            start = 0
            while start < len(text):  # about a megabyte at a time
                end = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + (1 << 20), "right")))
                found = _majorities(text.slice(start, end - start).to_pylist(), width)
                yield pa.record_batch([batch.column(0).slice(start, end - start), pa.array(found.view(np.int64))],
                                      names=["doc_id", "fingerprint"])
                start = end

    return docs.select("doc_id", "text").mapInArrow(work, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, fingerprint bigint")


def distances(found: np.ndarray, references: np.ndarray) -> np.ndarray:
    """The table of distances: a row for each fingerprint, a column for each reference."""
    return np.bitwise_count(found[:, None] ^ references).astype(np.int8)


def _sections() -> list[np.uint64]:
    """Five masks that share out the 64 bits."""
    bounds = [round(64 * k / SECTIONS) for k in range(SECTIONS + 1)]
    return [np.uint64((1 << b) - (1 << a)) for a, b in zip(bounds, bounds[1:])]


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each fingerprint under a key for every two sections."""
    for batch in batches:
        found = batch.column(0).to_numpy().view(np.uint64)
        table = distances(found, REFERENCES)
        near = [(table - distances(found, REFERENCES ^ section)).view(np.uint64).ravel() for section in _sections()]
        for k, (a, b) in enumerate(combinations(near, SECTIONS - DISTANCE)):
            key = mixed(mixed(a + np.uint64(k)) + b)
            yield pa.record_batch([pa.array(key.view(np.int64)), batch.column(0)], schema=KEYED)


def _close(found: np.ndarray, a: np.ndarray, b: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Those of the pairs of places (a, b) whose fingerprints differ in few bits."""
    for column in table.T:
        near = np.abs(column[a] - column[b]) <= DISTANCE
        a, b = a[near], b[near]
    near = np.bitwise_count(found[a] ^ found[b]) <= DISTANCE
    return a[near], b[near]


def _trees(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``label`` with the smallest place that each place reaches once the pairs (a, b) are linked as well."""
    while True:
        new, low = label.copy(), np.minimum(label[a], label[b])
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _linked(keys: np.ndarray, found: np.ndarray) -> np.ndarray:
    """For fingerprints in order of their keys, the first place that each is linked with under its key."""
    table, label = distances(found, REFERENCES), np.arange(len(found))
    open_, step, pairs, waiting = np.arange(len(found)), 1, [], 0
    while len(open_):
        open_ = open_[open_ + step < len(found)]
        open_ = open_[keys[open_] == keys[open_ + step]]
        pairs.append(_close(found, open_, open_ + step, table))
        waiting += len(pairs[-1][0])
        step += 1
        if waiting > 1 << 20 or not len(open_):
            label = _trees(label, *(np.concatenate(x) for x in zip(*pairs)))
            pairs, waiting = [], 0
    return label


def _compare(batches: Iterator[pa.RecordBatch], most: float) -> Iterator[pa.RecordBatch]:
    """Links within the groups of equal keys, which come one after the other.

    The members of groups of more than ``most`` are passed on without a partner.
    """
    def settle(keys: np.ndarray, found: np.ndarray) -> pa.RecordBatch:
        label = _linked(keys, found.view(np.uint64))
        link = np.flatnonzero(label != np.arange(len(label)))
        return pa.record_batch([keys[link], found[link], found[label[link]]], schema=LINKS)

    rest, crowded = [np.empty(0, dtype=np.int64)] * 2, None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys, found = (np.append(r, c.to_numpy()) for r, c in zip(rest, batch.columns))
        names, sizes = np.unique(keys, return_counts=True)
        large = np.isin(keys, names[(sizes > most) | (names == crowded)])
        # The last group may go on in the next batch.
        crowded, last = (keys[-1] if large[-1] else None), keys == keys[-1]
        yield pa.record_batch([keys[large], found[large], pa.nulls(int(large.sum()), pa.int64())], schema=LINKS)
        yield settle(keys[~large & ~last], found[~large & ~last])
        rest = keys[last & ~large], found[last & ~large]
    yield settle(*rest)


def near_fingerprints(found: DataFrame) -> DataFrame:
    """Links (doc_id, other) between fingerprints that join all values of the
    column ``fingerprint``, which are distinct, that differ in 3 bits or fewer."""
    def compared(keyed: DataFrame, most: float) -> DataFrame:
        return keyed.repartition("key").sortWithinPartitions("key").mapInArrow(
            lambda batches: _compare(batches, most), "key bigint, doc_id bigint, other bigint")

    keyed = found.select("fingerprint").mapInArrow(_keys, "key bigint, fingerprint bigint")
    links = stored(compared(keyed, GROUP), "fingerprint_links")
    # A large group is cut into tiles, and any two tiles meet in a group of their own.
    crowds = links.where("other IS NULL").select("key", F.col("doc_id").alias("fingerprint"))
    tiles = crowds.groupBy("key").agg(F.ceil(F.count("*") * 2 / GROUP).alias("tiles"))
    tiled = (crowds.join(tiles, "key").withColumn("tile", F.pmod(F.xxhash64("fingerprint"), "tiles"))
             .withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1))))
    meetings = tiled.select(F.xxhash64("key", F.least("tile", "with"), F.greatest("tile", "with")).alias("key"), "fingerprint")
    return (links.where("other IS NOT NULL").unionByName(compared(meetings, float("inf")))
            .select("doc_id", "other").distinct())


def similar_fingerprints(docs: DataFrame, width: int = 3) -> DataFrame:
    """Groups of documents by fingerprint: doc_id, fingerprint (16 hexadecimal
    digits), component_id.

    Documents whose fingerprints differ in 3 bits or fewer are linked, and a
    component, named by its smallest doc_id, is what links reach.  All texts
    without words have the fingerprint 0 and so are linked.  One row comes back
    for each row of ``docs``, repeated ones and those without a doc_id
    included; a component of the latter alone has no name.
    """
    found = stored(fingerprints(docs, width), "fingerprints")
    distinct = stored(found.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct_fingerprints")
    linked = components(near_fingerprints(distinct)).select(F.col("doc_id").alias("fingerprint"), F.col("component_id").alias("group"))
    grouped = distinct.join(linked, "fingerprint", "left").withColumn("group", F.coalesce("group", "fingerprint"))
    names = grouped.groupBy("group").agg(F.min("first").alias("component_id"))
    named = stored(grouped.join(names, "group").select("fingerprint", "component_id"), "fingerprint_groups")
    return found.join(named, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def fingerprint_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Documents grouped by fingerprints of 3 words in a row."""
    return similar_fingerprints(read(spark, folder, "documents"))
