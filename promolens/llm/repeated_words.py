"""Removing passages of words that occurred before, by fixed-block anchors.

Every text is cut into blocks of ten words that do not overlap, and these are
indexed.  All ten-word windows of all texts probe the index.  Any passage of
twenty words holds a whole indexed block, so a passage that occurs twice is hit
in both places.  Around the hits every twenty-word window is compared by its
digest: runs of equal windows are the maximal repeats, and of each window the
first occurrence stays.
"""

from __future__ import annotations

import hashlib
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from promolens.llm.blocks import (ANSWERS, answered, answers, block_text, by_bucket, covered, in_blocks, pack_places,
                                  packed_rows, question_columns, question_schema, repeats_inside, settled, unpack_places)
from promolens.llm.common import TextBlock, on_own_ids, partitions_for, read
from promolens.llm.hashing import mixed, window_digests, word_bounds, word_digests

WINDOW = 20
PROBES = ("probes", "places", "anchors")
WINDOWS = ("digests", "places")


def _windows(values: np.ndarray, first: np.ndarray, width: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Start and digest of every window that lies within one document."""
    digests = mixed(window_digests(values, width, seed))
    owner = np.searchsorted(first, np.arange(len(values)), "right")
    starts = np.flatnonzero(owner[:len(digests)] == owner[width - 1:]) if len(digests) else np.empty(0, np.int64)
    return starts, digests[starts]


def _words(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte and end of each word, and the number of each document's first word."""
    starts, ends = word_bounds(block.data, block.bounds)
    return starts, ends, np.searchsorted(starts, block.bounds[:-1])


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Remove each word covered by a window of words that also starts earlier.

    Earlier means in a document with a smaller doc_id, or before in the same
    one; windows are judged on the texts as given.  Returns one row per
    document: doc_id, n_words, n_removed, kept_text, kept_sha256, where the
    kept words are joined by one space.  A null text has no words.  Words are
    compared as they are, by 96 bits of digest.  Rows without a doc_id come
    first, and rows that share one are documents of their own.
    """
    return on_own_ids(docs, lambda own: _remove_repeats(own, window))


def _remove_repeats(docs: DataFrame, window: int) -> DataFrame:
    anchor, n_buckets = window // 2, partitions_for(docs)
    blocks = in_blocks(docs)

    def probe(table: pa.Table) -> pa.Table:
        block, number = block_text(table), table["block"][0].as_py()
        starts, ends, first = _words(block)
        places, digests = _windows(word_digests(block.data, starts, ends), first, anchor)
        inside = places - first[np.searchsorted(first, places, "right") - 1]
        anchors = np.unique(digests[inside % anchor == 0])
        anchors = {b: anchors[i].astype("<u4").tobytes() for b, i in by_bucket(anchors, n_buckets)}
        later, repeated = repeats_inside(digests)
        rows = [(number % n_buckets, number, None, pack_places(places[repeated]), None)]
        places, digests = places[~later], digests[~later]
        rows += [(b, number, digests[i].astype("<u4").tobytes(), pack_places(places[i]), anchors.get(b, b""))
                 for b, i in by_bucket(digests, n_buckets)]
        return packed_rows(rows, *PROBES)

    def hits(table: pa.Table) -> pa.Table:
        table, rows = settled(table, "probes")
        if not table.num_rows:
            return answers(rows)
        probes = [np.frombuffer(x, dtype="<u4") for x in table["probes"].to_pylist()]
        index = np.unique(np.concatenate([np.frombuffer(x, dtype="<u4") for x in table["anchors"].to_pylist()]))
        everything = np.sort(np.concatenate(probes))
        index = np.intersect1d(index, everything[1:][everything[1:] == everything[:-1]])
        for b, keys, places in zip(table["block"].to_pylist(), probes, table["places"].to_pylist()):
            found = np.isin(keys, index)
            if found.any():
                rows.append((b, unpack_places(places)[found], None))
        return answers(rows)

    def extend(table: pa.Table, hit: pa.Table) -> pa.Table:
        if not hit.num_rows or not table.num_rows:
            return question_schema(*WINDOWS).empty_table()
        block, number = block_text(table), table["block"][0].as_py()
        starts, ends, first = _words(block)
        hit_before = np.concatenate([[0], np.cumsum(answered(hit, len(starts)))])
        places, digests = _windows(word_digests(block.data, starts, ends), first, window)
        near = hit_before[places + window - anchor + 1] > hit_before[places]
        _, more = _windows(word_digests(block.data, starts, ends, 1), first, window, 1)
        places, digests, more = places[near], digests[near], more[near].astype("<u4")
        later, _ = repeats_inside(digests, more)
        rows = [(number % n_buckets, number, None, pack_places(places[later]))]
        places, digests, more = places[~later], digests[~later], more[~later]
        rows += [(b, number, digests[i].astype("<u8").tobytes() + more[i].tobytes(), pack_places(places[i]))
                 for b, i in by_bucket(digests, n_buckets)]
        return packed_rows(rows, *WINDOWS)

    def compare(table: pa.Table) -> pa.Table:
        table, rows = settled(table, "digests")
        if not table.num_rows:
            return answers(rows)
        raw = table["digests"].to_pylist()
        sizes = [len(x) // 12 for x in raw]
        later, _ = repeats_inside(np.concatenate([np.frombuffer(x, dtype="<u8", count=n) for x, n in zip(raw, sizes)]),
                                  np.concatenate([np.frombuffer(x, dtype="<u4", offset=8 * n) for x, n in zip(raw, sizes)]))
        for b, places, found in zip(table["block"].to_pylist(), table["places"].to_pylist(),
                                    np.split(later, np.cumsum(sizes)[:-1])):
            if found.any():
                rows.append((b, unpack_places(places)[found], None))
        return answers(rows)

    def remove(table: pa.Table, repeats: pa.Table) -> pa.Table:
        if not table.num_rows:
            return out.empty_table()
        block = block_text(table)
        first, size = np.append(_words(block)[2], 0), len(_words(block)[0])
        first[-1] = size
        gone = covered(np.flatnonzero(answered(repeats, size)), window, size)
        raw, rows = block.data.tobytes(), []
        for k, doc_id in enumerate(block.ids.tolist()):
            words, dropped = raw[block.bounds[k]:block.bounds[k + 1]].split(), gone[first[k]:first[k + 1]]
            n = int(dropped.sum())
            kept = b" ".join(compress(words, (~dropped).tolist()) if n else words)
            rows.append((doc_id, len(words), n, kept.decode("utf-8", "replace"), hashlib.sha256(kept).hexdigest()))
        return pa.Table.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(out.types)], schema=out)

    out = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()),
                     ("kept_text", pa.string()), ("kept_sha256", pa.string())])
    found = (blocks.groupBy("block").applyInArrow(probe, question_columns(*PROBES))
             .groupBy("bucket").applyInArrow(hits, ANSWERS))
    repeats = (blocks.groupBy("block").cogroup(found.groupBy("block")).applyInArrow(extend, question_columns(*WINDOWS))
               .groupBy("bucket").applyInArrow(compare, ANSWERS))
    return blocks.groupBy("block").cogroup(repeats.groupBy("block")).applyInArrow(
        remove, "doc_id bigint, n_words bigint, n_removed bigint, kept_text string, kept_sha256 string")


def without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document once repeated passages of 20 words are removed."""
    return remove_repeats(read(spark, folder, "documents")).drop("kept_text")
