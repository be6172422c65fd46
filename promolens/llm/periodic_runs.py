"""Runs of words that repeat with a period, found document by document.

A run of period q is at least 2 * q long and so covers two neighbours of the
grid 0, q, 2q, ...  Going through the grids of all periods takes n log n steps,
and each step asks how far two places of a text agree, forwards and backwards.

That question is answered from suffixes at sampled places only.  The samples
follow a difference cover: any two places reach samples together within a few
words, which are compared directly, and from there on the common prefix of two
sampled suffixes is a minimum over the sorted samples.

Texts share no work, so there is no shuffle; short ones are handled together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolens.llm.common import TextBlock, text_blocks
from promolens.llm.hashing import word_bounds

MIN_LENGTH = 12
COVER, PERIOD = np.array([0, 1, 3]), 7  # every difference modulo 7 is one of two elements of the cover
PAIRS = 1 << 20  # places of the grids that are looked at together
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _meetings() -> np.ndarray:
    """For two remainders modulo 7, the fewest words after which both places are samples."""
    places = np.arange(PERIOD)
    sampled = np.isin((places[:, None] + places) % PERIOD, COVER)  # remainder, words ahead
    return (sampled[:, None] & sampled[None]).argmax(axis=2)


class Extensions:
    """How many words two places of a text have in common from there on.

    ``words`` are numbers whose last occurs nowhere else.
    """

    MEET = _meetings()

    def __init__(self, words: np.ndarray):
        self.words = words
        blocks = -(-len(words) // PERIOD)
        places = (np.arange(blocks)[:, None] * PERIOD + COVER).ravel()
        padded = np.append(words, words.max() + 1 + np.arange(3 * PERIOD))  # what stands behind the end is unlike all
        pairs = self._ranked(padded[:-1], padded[1:])
        fours = self._ranked(pairs[places], pairs[places + 2])
        sixes = self._ranked(fours, pairs[places + 4])
        levels = [self._ranked(sixes, padded[places + 6])]
        self._sort(levels)
        order = np.argsort(levels[-1], kind="stable")
        self.rank = np.empty(len(order), dtype=np.int64)
        self.rank[order] = np.arange(len(order))
        self.least = [self._neighbours(levels, order, places, padded)]
        while 2 << (len(self.least) - 1) <= len(order):
            half = 1 << (len(self.least) - 1)
            self.least.append(np.minimum(self.least[-1][:-half], self.least[-1][half:]))

    @staticmethod
    def _ranked(first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Numbers for pairs: equal for equal pairs, and in their order."""
        return np.unique(first * (int(second.max()) + 1) + second, return_inverse=True)[1]

    @staticmethod
    def _sort(levels: list[np.ndarray]) -> None:
        """Append ranks by twice as many words each until all samples differ.

        Only samples that still have an equal are sorted again.
        """
        rank = levels[0]
        counts = np.bincount(rank)
        rank = levels[0] = (np.cumsum(counts) - counts)[rank]  # samples before the first equal one
        step = len(COVER)
        while True:
            open_ = np.flatnonzero(np.bincount(rank, minlength=len(rank))[rank] > 1)
            if not len(open_):
                return
            # A sample so near to the end has no equal, whatever number is taken for its successor.
            after = rank[np.minimum(open_ + step, len(rank) - 1)]
            open_ = open_[np.lexsort((after, rank[open_]))]
            old, after = rank[open_], rank[np.minimum(open_ + step, len(rank) - 1)]
            place = np.arange(len(open_))
            group = np.append(True, old[1:] != old[:-1])
            new = group | np.append(True, after[1:] != after[:-1])
            rank = rank.copy()
            rank[open_] = old + np.maximum.accumulate(place * new) - np.maximum.accumulate(place * group)
            levels.append(rank)
            step *= 2

    @staticmethod
    def _neighbours(levels: list[np.ndarray], order: np.ndarray, places: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Words that each sorted sample shares with the one before it."""
        a, b, shared = order[:-1].copy(), order[1:].copy(), np.zeros(len(order), dtype=np.int64)
        for k in reversed(range(len(levels))):
            rank = np.append(levels[k], -1)
            same = rank[np.minimum(a, len(order))] == rank[np.minimum(b, len(order))]
            step = same * (len(COVER) << k)
            a, b = a + step, b + step
            shared[1:] += same * (PERIOD << k)
        open_ = np.arange(1, len(order))
        for _ in range(PERIOD):
            ahead = shared[open_]
            open_ = open_[words[places[order[open_]] + ahead] == words[places[order[open_ - 1]] + ahead]]
            shared[open_] += 1
        return shared

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words from ``a`` on equal those from ``b`` on, for places a < b."""
        meet = self.MEET[a % PERIOD, b % PERIOD]
        shared = np.zeros(len(a), dtype=np.int64)
        open_ = np.arange(len(a))
        for k in range(PERIOD):
            arrived = open_[meet[open_] == k]
            if len(arrived):
                low, high = (self.rank[(x[arrived] + k) // PERIOD * len(COVER) + np.searchsorted(COVER, (x[arrived] + k) % PERIOD)]
                             for x in (a, b))
                low, high = np.minimum(low, high) + 1, np.maximum(low, high) + 1
                level = np.frexp(high - low)[1] - 1
                for wide in np.unique(level):
                    now = level == wide
                    least = self.least[wide]
                    shared[arrived[now]] += np.minimum(least[low[now]], least[high[now] - (1 << int(wide))])
                open_ = open_[meet[open_] > k]
            open_ = open_[self.words[a[open_] + k] == self.words[b[open_] + k]]
            if not len(open_):
                break
            shared[open_] += 1
        return shared


def _agreeing(words: np.ndarray, owner: np.ndarray, longest: int, min_length: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places i and periods q of the grids at which a run may lie, some periods at a time.

    A run needs as many words in common around i and i + q as it is longer
    than q, so half of them stand before or behind; a few are looked at.
    """
    # Places outside of the text are read as its last word, which is unlike all others.
    padded = np.concatenate([words, np.full(PERIOD, words[-1])])
    ends = np.cumsum((len(words) - 1) // np.arange(1, longest // 2 + 1))
    q = 0
    while q < len(ends):
        done = int(ends[q - 1]) if q else 0
        upto = max(q + 1, int(np.searchsorted(ends, done + PAIRS, "right")))
        counts = np.diff(ends[q:upto], prepend=done)
        period = np.repeat(np.arange(q + 1, upto + 1), counts)
        place = (np.arange(len(period)) - np.repeat(np.cumsum(counts) - counts, counts)) * period
        q = upto
        same = words[place] == words[place + period]
        place, period = place[same], period[same]
        same = owner[place] == owner[place + period]
        place, period = place[same], period[same]
        need = np.minimum((np.maximum(period, min_length - period) + 1) // 2, PERIOD)
        ahead, behind = np.ones(len(place), dtype=bool), np.ones(len(place), dtype=bool)
        for k in range(PERIOD):
            ahead &= (need <= k) | (padded[place + k] == padded[place + period + k])
            behind &= (need <= k) | ((place > k) & (padded[place - k - 1] == padded[place + period - k - 1]))
        yield place[ahead | behind], period[ahead | behind]


def runs(words: np.ndarray, sizes: np.ndarray, min_length: int = MIN_LENGTH) -> np.ndarray:
    """Rows (text, start, length, period) of all runs, by text, start and period.

    ``words`` are the words of all texts as numbers from 0 and ``sizes`` how
    many each text has.
    """
    none = np.empty((0, 4), dtype=np.int64)
    if not len(words) or sizes.max() < min_length:
        return none
    known = int(words.max()) + 1

    def ended(words, sizes):
        """The texts one after the other, each with an end of its own, whose text each word is, and the first words."""
        owner = np.repeat(np.arange(len(sizes)), sizes + 1)
        last = np.cumsum(sizes + 1) - 1
        inner = np.ones(len(owner), dtype=bool)
        inner[last] = False
        out = np.empty(len(owner), dtype=np.int64)
        out[inner], out[last] = words, known + np.arange(len(sizes))
        return out, owner, last - sizes

    text, owner, _ = ended(words, sizes)
    chosen = np.unique(np.concatenate([np.unique(owner[place]) for place, _ in _agreeing(text, owner, int(sizes.max()), min_length)]))
    if not len(chosen):
        return none
    # Suffixes are sorted only for the texts in which something was found.
    text, owner, first = ended(text[np.isin(owner, chosen) & (text < known)], sizes[chosen])
    forwards, backwards = Extensions(text), Extensions(np.append(text[:-1][::-1], text[-1]))
    found = [none]
    for place, period in _agreeing(text, owner, int(sizes[chosen].max()), min_length):
        ahead, behind = forwards.common(place, place + period), np.zeros(len(place), dtype=np.int64)
        inner = np.flatnonzero(place > 0)
        mirrored = len(text) - 1 - place[inner]
        behind[inner] = backwards.common(mirrored - period[inner], mirrored)
        length = ahead + behind + period
        # A run is taken at the first place of the grid that it covers.
        whole = (length >= np.maximum(min_length, 2 * period)) & (behind < period)
        number = owner[place[whole]]
        found.append(np.stack([chosen[number], (place - behind)[whole] - first[number], length[whole], period[whole]], axis=1))
    found = np.concatenate(found)
    found = found[np.lexsort(found.T[::-1])]
    # A run also has the multiples of its period.
    found = found[np.append(True, (found[1:, :3] != found[:-1, :3]).any(axis=1))[:len(found)]]
    return found[np.lexsort((found[:, 3], found[:, 1], found[:, 0]))]


def _words(block: TextBlock) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts of a block, and how many each text has."""
    starts, ends = word_bounds(block.data, block.bounds)
    letters = block.data[~((block.data == 0x20) | ((block.data >= 0x09) & (block.data <= 0x0D)))]
    bounds = np.append(0, np.cumsum(ends - starts)).astype(np.int64)
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(letters)])
    return words, np.diff(np.searchsorted(starts, block.bounds))


def _listed(values: pa.Array, counts: np.ndarray) -> pa.Array:
    return pa.LargeListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int64()), values)


def find_runs(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """The runs of each document and its text without their repetitions.

    A run is a stretch of consecutive words in which words ``period`` apart are
    equal, which no neighbouring word continues, and which is at least twice
    its smallest period and ``min_length`` words long.  Returns one row per row
    of ``docs``: doc_id, runs (start, length and period in words, by start and
    period) and collapsed (the words that no run holds after its first period,
    joined by one space).  Null and blank texts have no runs and an empty
    collapsed text.  Other columns of ``docs`` are not looked at.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pa.record_batch([pa.array(np.arange(batch.num_rows)), batch.column(1)], names=["row", "text"])
            for block in text_blocks([rows]):
                words, sizes = _words(block)
                numbers = words.dictionary_encode().indices.to_numpy().astype(np.int64)
                found = runs(numbers, sizes, min_length)
                first = (np.cumsum(sizes) - sizes)[found[:, 0]] + found[:, 1]
                change = np.zeros(len(words) + 1, dtype=np.int64)
                np.add.at(change, first + found[:, 3], 1)
                np.add.at(change, first + found[:, 2], -1)
                kept = np.cumsum(change[:-1]) == 0
                left = np.diff(np.append(0, np.cumsum(kept))[np.append(0, np.cumsum(sizes))])
                text = pc.binary_join(_listed(words.filter(pa.array(kept)), left), pa.scalar(b" ", pa.large_binary()))
                columns = [pa.array(found[:, k]) for k in (1, 2, 3)]
                yield pa.record_batch([
                    batch.column(0).take(pa.array(block.ids)),
                    _listed(pa.StructArray.from_arrays(columns, fields=list(RUN)), np.bincount(found[:, 0], minlength=len(sizes)))
                    .cast(pa.list_(RUN)),
                    text.cast(pa.large_string()).cast(pa.string())], names=["doc_id", "runs", "collapsed"])

    return docs.select("doc_id", "text").mapInArrow(
        search, f"doc_id {kind}, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string")


def run_report(docs: DataFrame) -> DataFrame:
    """Each document's runs in brief: doc_id, n_runs, the longest run (start,
    length, period, exponent_milli: thousandths of a period that it is long),
    runs_sha256 over all runs and collapsed_sha256 over what is left of the text.
    """
    longest = F.expr("reduce(runs, cast(null AS struct<start: bigint, length: bigint, period: bigint>), "
                     "(best, run) -> if(best IS NULL OR run.length > best.length, run, best))")
    lines = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    lines = F.when(F.size("runs") > 0, F.concat(lines, F.lit("\n"))).otherwise("")
    found = find_runs(docs).withColumn("longest", longest)
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.*",
        F.expr("longest.length * 1000 div longest.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
