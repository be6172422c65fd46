"""Removing byte strings that occurred before, with suffix arrays.

A suffix array of all texts would have to be one.  Instead every 100-byte
string is sent where its equals are: of the 24-byte strings in it the one with
the smallest digest decides, and that depends on nothing but the 100 bytes.
Strings in a row with the same decider travel as one segment, and only those
whose decider occurs more than once travel at all.  Where segments meet, equal
ones are folded into their first occurrence and the rest is put into suffix
arrays, whose neighbours with 100 bytes in common are the repeats.

At the edge of a passage that very many documents share, one decider has a
different segment in each of them.  Segments under a decider with more of them
than fit an array are cut into pieces of ``STEP`` strings, and what the strings
of a piece have in common decides where it goes.  A suffix array then holds
pieces that differ in no more than their first and last byte.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from promolens.llm.blocks import (ANSWERS, answered, answers, block_text, by_bucket, covered, in_blocks, pack_places,
                                  packed_rows, question_columns, question_schema, repeats_inside, settled, unpack_places)
from promolens.llm.common import on_own_ids, partitions_for, read
from promolens.llm.hashing import byte_values, mixed, window_digests
from promolens.llm.suffixes import common_prefixes, sort_suffixes

LENGTH = 100
DECIDER = 24
DECIDERS = ("digests", "places", "counts")
SEGMENTS = ("deciders", "places", "strings", "text")
ARRAY_BYTES = 1 << 20  # segments are sorted about a megabyte at a time
CROWDED = 2  # mark of a decider with more segments than that
STEP = 2  # strings in a piece of their segments


def _deciders(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Segments of a block: first string, end, and the place of their decider.

    Long texts are worked through in slices, so arrays stay a few megabytes.
    """
    found = []
    for start in range(0, len(data), 1 << 20):
        part = data[start:start + (1 << 20) + length - 1]
        if len(part) < length:
            break
        digests = mixed(window_digests(byte_values()[part], DECIDER))
        places = np.uint64((1 << 22) - 1)
        keys = (digests & ~places) | np.arange(len(digests), dtype=np.uint64)
        size, wide = 1, length - DECIDER + 1
        while 2 * size <= wide:
            keys = np.minimum(keys[:-size], keys[size:])
            size *= 2
        if wide > size:
            keys = np.minimum(keys[:len(keys) - (wide - size)], keys[wide - size:])
        strings = np.arange(start, start + len(keys))
        inside = np.searchsorted(bounds, strings, "right") == np.searchsorted(bounds, strings + length - 1, "right")
        strings, chosen = strings[inside], (keys[inside] & places).astype(np.int64) + start
        if len(strings):
            new = np.flatnonzero((np.diff(chosen) != 0) | (np.diff(strings) != 1)) + 1
            firsts, lasts = np.append(0, new), np.append(new, len(strings)) - 1
            found.append((strings[firsts], strings[lasts] + 1, chosen[firsts]))
    if not found:
        return (np.empty(0, dtype=np.int64),) * 3
    return tuple(np.concatenate(x) for x in zip(*found))


def _spread(firsts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All numbers from each first to before its end."""
    sizes = ends - firsts
    return np.repeat(firsts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())


def _decider_digests(data: np.ndarray, deciders: np.ndarray) -> np.ndarray:
    """The digests of the deciding strings."""
    total, values = np.zeros(len(deciders), dtype=np.uint64), byte_values(1)
    for k in range(DECIDER):
        total = total * np.uint64(0xD6E8FEB86659FD93) + values[data[deciders + k]]
    return mixed(total)


def _string_digests(data: np.ndarray, strings: np.ndarray, length: int) -> np.ndarray:
    """The digests of the strings of ``length`` bytes at ascending places."""
    found = [np.empty(0, dtype=np.uint64)]
    for start in range(0, len(data), 1 << 20):
        own = strings[np.searchsorted(strings, start):np.searchsorted(strings, start + (1 << 20))] - start
        if len(own):
            part = byte_values()[data[start:start + (1 << 20) + length - 1]]
            found.append(mixed(window_digests(part, length)[own]))
    return np.concatenate(found)


def _pieces(data: np.ndarray, firsts: np.ndarray, ends: np.ndarray, chosen: np.ndarray,
            length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut segments into pieces: first string, end, and digest of what all strings have in common.

    Cuts are counted from the decider, so equal strings lie in pieces with equal digests.
    """
    strings, deciders = _spread(firsts, ends), np.repeat(chosen, ends - firsts)
    last = deciders - (deciders - strings) // STEP * STEP  # the last string that the piece could have
    start = np.flatnonzero(np.append(True, (np.diff(last) != 0) | (np.diff(deciders) != 0))[:len(strings)])
    stop = np.append(start[1:], len(strings))[:len(start)] - 1
    return strings[start], strings[stop] + 1, _string_digests(data, last[start], length - STEP + 1)


def repeated_strings(segments: list[bytes], length: int) -> list[np.ndarray]:
    """For each segment, which of its strings of ``length`` bytes occur in an
    earlier segment of the list or earlier in the same one."""
    sizes = np.array([len(s) + 1 for s in segments])
    firsts = np.cumsum(sizes) - sizes
    text = np.frombuffer(b"\0".join(segments) + b"\0", dtype=np.uint8)
    whole = np.ones(len(text), dtype=bool)
    for k in range(length):
        whole[np.maximum(firsts + sizes - 1 - k, firsts)] = False
    suffixes = sort_suffixes(text, length)
    suffixes = suffixes[whole[suffixes]]
    group = np.cumsum(common_prefixes(text, suffixes, length) < length)
    order = np.lexsort((suffixes, group))
    again = np.zeros(len(text), dtype=bool)
    again[suffixes[order[1:]]] = group[order[1:]] == group[order[:-1]]
    return [again[a:a + n - length] for a, n in zip(firsts.tolist(), sizes.tolist())]


def remove_repeated_bytes(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Remove each byte covered by a string of ``length`` bytes that also
    starts earlier.

    Earlier means in a document with a smaller doc_id, or before in the same
    one; strings may overlap, never cross documents and are judged on the
    texts as given.  Returns one row per document: doc_id, n_bytes, n_removed,
    n_spans (runs of removed bytes), kept (the bytes left, which may cut a
    character), kept_sha256.  A null text is empty.  Rows without a doc_id come
    first, and rows that share one are documents of their own.
    """
    return on_own_ids(docs, lambda own: _remove_repeated_bytes(own, length))


def _remove_repeated_bytes(docs: DataFrame, length: int) -> DataFrame:
    n_buckets = partitions_for(docs)
    blocks = in_blocks(docs)

    def ask(table: pa.Table) -> pa.Table:
        block, number = block_text(table), table["block"][0].as_py()
        places = np.unique(_deciders(block.data, block.bounds, length)[2])
        digests = _decider_digests(block.data, places)
        later, repeated = repeats_inside(digests)
        rows = [(number % n_buckets, number, None, pack_places(places[repeated]), None)]
        distinct, counts = np.unique(digests, return_counts=True)
        places, digests = places[~later], digests[~later]
        counts = counts[np.searchsorted(distinct, digests)].astype("<u4")
        rows += [(b, number, digests[i].astype("<u4").tobytes(), pack_places(places[i]), counts[i].tobytes())
                 for b, i in by_bucket(digests, n_buckets)]
        return packed_rows(rows, *DECIDERS)

    def common(table: pa.Table) -> pa.Table:
        table, rows = settled(table, "digests")
        if not table.num_rows:
            return answers(rows)
        digests = [np.frombuffer(x, dtype="<u4") for x in table["digests"].to_pylist()]
        _, repeated = repeats_inside(np.concatenate(digests))
        counts = np.concatenate([np.frombuffer(x, dtype="<u4") for x in table["counts"].to_pylist()])
        _, number = np.unique(np.concatenate(digests), return_inverse=True)
        # A segment is shorter than two strings.
        crowded = np.bincount(number, weights=counts)[number] * 2 * length > ARRAY_BYTES
        marks = np.where(crowded, CROWDED, repeated).astype(np.uint8)
        for b, places, found in zip(table["block"].to_pylist(), table["places"].to_pylist(),
                                    np.split(marks, np.cumsum([len(d) for d in digests])[:-1])):
            if found.any():
                rows.append((b, unpack_places(places)[found > 0], found[found > 0]))
        return answers(rows)

    def send(table: pa.Table, repeated: pa.Table) -> pa.Table:
        if not table.num_rows or not repeated.num_rows:
            return question_schema(*SEGMENTS).empty_table()
        block, number = block_text(table), table["block"][0].as_py()
        firsts, ends, chosen = _deciders(block.data, block.bounds, length)
        marks = answered(repeated, len(block.data))[chosen]
        firsts, ends, chosen, marks = firsts[marks > 0], ends[marks > 0], chosen[marks > 0], marks[marks > 0]
        digests = _decider_digests(block.data, chosen)
        crowded = np.isin(digests, digests[marks == CROWDED])  # only a decider's first place has the mark
        pieces = _pieces(block.data, firsts[crowded], ends[crowded], chosen[crowded], length)
        firsts, ends, digests = (np.append(all_[~crowded], cut) for all_, cut in zip((firsts, ends, digests), pieces))
        order = np.argsort(firsts)
        firsts, ends, digests = firsts[order], ends[order], digests[order]
        raw, seen = block.data.tobytes(), set()
        segments = (raw[s:e + length - 1] for s, e in zip(firsts.tolist(), ends.tolist()))
        new = np.array([not (s in seen or seen.add(s)) for s in segments], dtype=bool)
        rows = [(number % n_buckets, number, None, pack_places(_spread(firsts[~new], ends[~new])), None, None)]
        firsts, ends, digests = firsts[new], ends[new], digests[new]
        for b, i in by_bucket(digests, n_buckets):
            text = b"".join([raw[s:e + length - 1] for s, e in zip(firsts[i].tolist(), ends[i].tolist())])
            rows.append((b, number, digests[i].astype("<u4").tobytes(), pack_places(firsts[i]),
                         (ends[i] - firsts[i]).astype("<u2").tobytes(), text))
        return packed_rows(rows, *SEGMENTS)

    def compare(table: pa.Table) -> pa.Table:
        table, rows = settled(table, "deciders")
        if not table.num_rows:
            return answers(rows)
        blocks_, places, counts, deciders, segments = [], [], [], [], []
        for row in table.to_batches(max_chunksize=1):
            _, b, digests, firsts, strings, text = (c[0].as_py() for c in row.columns)
            strings = np.frombuffer(strings, dtype="<u2").astype(np.int64)
            ends = np.cumsum(strings + length - 1)
            segments += [text[s:e] for s, e in zip([0, *ends[:-1].tolist()], ends.tolist())]
            blocks_.append(np.full(len(strings), b))
            places.append(unpack_places(firsts))
            counts.append(strings)
            deciders.append(np.frombuffer(digests, dtype="<u4"))
        blocks_, places, counts, deciders = map(np.concatenate, (blocks_, places, counts, deciders))
        # Segments stand in order of occurrence: equal ones after the first are
        # repeats as a whole, and the first speaks for all of them.
        seen: dict[bytes, int] = {}
        distinct = [k for k, s in enumerate(segments) if seen.setdefault(s, k) == k]
        copy = np.ones(len(segments), dtype=bool)
        copy[distinct] = False
        found = []
        # Strings can only be equal under equal deciders, so those stay together.
        distinct = np.array(distinct)[np.argsort(deciders[distinct], kind="stable")]
        filled = np.cumsum(counts[distinct] + length)
        change = np.append(np.flatnonzero(np.diff(deciders[distinct])) + 1, len(distinct))
        start = 0
        while start < len(distinct):
            limit = (filled[start - 1] if start else 0) + ARRAY_BYTES
            fits = change[(change > start)]
            end = int(fits[max(0, np.searchsorted(filled[fits - 1], limit, "right") - 1)])
            group = np.sort(distinct[start:end])
            found += [(k, again) for k, again in zip(group.tolist(), repeated_strings([segments[k] for k in group], length))
                      if again.any()]
            start = end
        copies = np.flatnonzero(copy)
        starts = [_spread(places[copies], places[copies] + counts[copies])]
        owners = [np.repeat(blocks_[copies], counts[copies])]
        for k, again in found:
            starts.append(places[k] + np.flatnonzero(again))
            owners.append(np.full(len(starts[-1]), blocks_[k]))
        starts, owners = np.concatenate(starts), np.concatenate(owners)
        order = np.lexsort((starts, owners))
        starts, owners = starts[order], owners[order]
        names, cuts = np.unique(owners, return_index=True)
        return answers([*rows, *((int(b), s, None) for b, s in zip(names, np.split(starts, cuts[1:])))])

    def remove(table: pa.Table, repeats: pa.Table) -> pa.Table:
        if not table.num_rows:
            return out.empty_table()
        block = block_text(table)
        gone = covered(np.flatnonzero(answered(repeats, len(block.data))), length, len(block.data))
        rows = []
        for doc_id, a, b in zip(block.ids.tolist(), block.bounds[:-1].tolist(), block.bounds[1:].tolist()):
            dropped = gone[a:b]
            kept = block.data[a:b][~dropped].tobytes()
            spans = int(dropped[:1].sum() + (dropped[1:] & ~dropped[:-1]).sum())
            rows.append((doc_id, b - a, int(dropped.sum()), spans, kept, hashlib.sha256(kept).hexdigest()))
        return pa.Table.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(out.types)], schema=out)

    out = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()),
                     ("kept", pa.binary()), ("kept_sha256", pa.string())])
    repeated = (blocks.groupBy("block").applyInArrow(ask, question_columns(*DECIDERS))
                .groupBy("bucket").applyInArrow(common, ANSWERS))
    repeats = (blocks.groupBy("block").cogroup(repeated.groupBy("block")).applyInArrow(send, question_columns(*SEGMENTS))
               .groupBy("bucket").applyInArrow(compare, ANSWERS))
    return blocks.groupBy("block").cogroup(repeats.groupBy("block")).applyInArrow(
        remove, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary, kept_sha256 string")


def without_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document once repeated strings of 100 bytes are removed."""
    return remove_repeated_bytes(read(spark, folder, "documents")).drop("kept")
