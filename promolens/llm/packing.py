"""Packing documents into sequences of fixed capacity.

Which lengths share a sequence depends only on how many pieces have each
length, so the plan is made from that table of at most ``capacity`` counts,
whatever the size of the corpus; pieces then look up their own place in it.
Pieces longer than a third of the capacity are matched first, at most two to a
sequence, and the others go to the smallest gap that holds them.
"""

from __future__ import annotations

import bisect
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from promolens.llm.common import read, stored, text_blocks
from promolens.llm.encoding import encoder, tokenizer_file

CAPACITY = 4096
PIECES = ("doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, part int, place bigint")


class _Gaps:
    """Open sequences by the room they have: runs (first sequence, how many)."""

    def __init__(self):
        self.sizes, self.runs = [], {}

    def add(self, gap: int, first: int, n: int) -> None:
        if gap > 0 and n > 0:
            if gap not in self.runs:
                bisect.insort(self.sizes, gap)
                self.runs[gap] = []
            self.runs[gap].append((first, n))

    def take(self, length: int, most: int) -> tuple[int, int, int] | None:
        """Up to ``most`` sequences with the smallest gap that holds ``length``."""
        i = bisect.bisect_left(self.sizes, length)
        if i == len(self.sizes):
            return None
        gap = self.sizes[i]
        first, n = self.runs[gap].pop()
        if n > most:
            self.runs[gap].append((first + most, n - most))
        elif not self.runs[gap]:
            del self.runs[gap], self.sizes[i]
        return gap, first, min(n, most)


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> np.ndarray:
    """Places for ``counts[length]`` pieces of each length.

    Rows are (length, n, first sequence, offset): the next n pieces of that
    length go to consecutive sequences from the first one, at that offset.
    """
    left, slots, gaps, sequences = dict(counts), [], _Gaps(), 0
    large = sorted(x for x in left if 3 * x > capacity)
    while large:
        a = large[-1]
        i = bisect.bisect_right(large, capacity - a) - 1
        b = large[i] if i >= 0 else None
        if b is None:
            n = left.pop(a)
            large.pop()
        else:
            n = left[a] // 2 if a == b else min(left[a], left[b])
            if not n:  # one piece is left that would pair with its own length
                b, n = (large[i - 1], 1) if i else (None, 1)
            for x in (a, b):
                if x is not None:
                    left[x] -= n
            for x in {a, b} - {None}:
                if not left[x]:
                    del left[x]
                    large.remove(x)
        slots.append((a, n, sequences, 0))
        if b is not None:
            slots.append((b, n, sequences, a))
        gaps.add(capacity - a - (b or 0), sequences, n)
        sequences += n
    for length in sorted(left, reverse=True):
        rest = left[length]
        while rest:
            found = gaps.take(length, rest)
            if found is None:  # new sequences, as many of this length in each as fit
                each = min(capacity // length, rest)
                n = rest // each
                slots += [(length, n, sequences, k * length) for k in range(each)]
                gaps.add(capacity - each * length, sequences, n)
                sequences, rest = sequences + n, rest - n * each
            else:
                gap, first, n = found
                slots.append((length, n, first, capacity - gap))
                gaps.add(gap - length, first, n)
                rest -= n
    return np.array(slots, dtype=np.int64).reshape(-1, 4)


def cut_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = CAPACITY) -> DataFrame:
    """Encode every whole text and cut it every ``capacity`` ids.

    ``place`` numbers the pieces of one length within ``part``, the task that
    wrote them; the rows are stored, so the numbers hold from then on.
    """
    end = np.array([end_id], dtype="<u4").tobytes()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part = encoder(tokenizer, False), TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, dtype=np.int64)
        for block in text_blocks(batches):
            raw = block.data.tobytes()
            texts = [raw[a:b].decode("utf-8", "replace") for a, b in zip(block.bounds[:-1], block.bounds[1:])]
            rows = []
            for doc_id, x in zip(block.ids.tolist(), encode(texts)):
                x += end
                for k in range(0, len(x), 4 * capacity):
                    ids = x[k:k + 4 * capacity]
                    length = len(ids) // 4
                    rows.append((doc_id, k // (4 * capacity), k // 4, length, zlib.crc32(ids), part, int(seen[length])))
                    seen[length] += 1
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), schema.types)]
            yield pa.RecordBatch.from_arrays(columns, schema=schema)

    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                        ("ids_crc32", pa.int64()), ("part", pa.int32()), ("place", pa.int64())])
    return stored(docs.select("doc_id", "text").mapInArrow(pieces, PIECES), "token_pieces")


def pack(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = CAPACITY) -> DataFrame:
    """Pack all documents: doc_id, piece, start, length, ids_crc32,
    sequence_id, offset.

    A null or empty text is one end id.  Only documents longer than a whole
    sequence are cut.  Repeated documents are packed as often as they occur.
    """
    pieces = cut_pieces(docs, tokenizer, end_id, capacity)
    counts = pieces.groupBy("part", "length").agg(F.count("*").alias("n"))
    totals = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    slots = plan_sequences(totals, capacity)
    slots = slots[np.argsort(slots[:, 0], kind="stable")]
    # Piece number k of a length, counted from that length's first slot.
    ends = np.cumsum(slots[:, 1])
    base = np.zeros(capacity + 2, dtype=np.int64)
    np.add.at(base, slots[:, 0] + 1, slots[:, 1])
    base = np.cumsum(base)

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, number = (batch.column(n).to_numpy() for n in ("length", "number"))
            number = number + base[length]
            slot = np.searchsorted(ends, number, "right")
            sequence = slots[slot, 2] + number - (ends[slot] - slots[slot, 1])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(sequence), pa.array(slots[slot, 3])],
                names=[*batch.schema.names[:-1], "sequence_id", "offset"])

    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select("part", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    numbered = pieces.join(firsts, ["part", "length"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("first") + F.col("place")).alias("number"))
    return numbered.mapInArrow(places, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, "
                                       "sequence_id bigint, offset bigint")


def packed_sequences(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """All documents packed into sequences of 4,096 tokens."""
    return pack(read(spark, folder, "documents"), tokenizer or tokenizer_file("word_bpe_49k.json"), end_id=1)
