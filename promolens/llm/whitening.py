"""Whitening: turning vectors so that their components are uncorrelated and of equal spread.

Every partition keeps the spectrum of the vectors it has seen and brings it up
to date with each batch.  Spectra are combined in a tree, so neither a task nor the
driver gets more than a few of them.  The combined directions then span the
space in which the covariance is measured once more over all vectors and solved
again, which removes what many small steps have added up to.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolens.llm.common import stored
from promolens.llm.spectra import Spectrum

COMPONENTS = 32
TOGETHER = 8  # partial results that one task combines
FLAT = 1e-10  # a component with this share of the largest variance or less has none
PART = pa.schema([("part", pa.int64()), ("size", pa.int64()), ("n", pa.int64()), ("data", pa.binary())])
PART_COLUMNS = "part bigint, size bigint, n bigint, data binary"


def complete(vectors: DataFrame) -> DataFrame:
    """(vec_id, embedding) of the vectors that are neither null nor empty and hold finite numbers only."""
    whole = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v.cast("double")) & (F.abs(v.cast("double")) < float("inf")))
    return vectors.select("vec_id", "embedding").where(whole & (F.size("embedding") > 0))


def _matrices(column: pa.Array) -> Iterator[np.ndarray]:
    """The vectors of a batch as one matrix for each length."""
    lengths = pc.list_value_length(column)
    for length in pc.unique(lengths).to_pylist():
        own = column.filter(pc.equal(lengths, length))
        yield own.flatten().to_numpy(zero_copy_only=False).reshape(-1, length)


def _combined(parts: DataFrame, merge: Callable[[list[dict]], bytes]) -> DataFrame:
    """Partial results of the same vector length merged in a tree until one is left for each."""
    def join(table: pa.Table) -> pa.Table:
        rows = table.sort_by("part").to_pylist()
        return pa.Table.from_pylist([{"part": rows[0]["part"] // TOGETHER, "size": rows[0]["size"],
                                      "n": sum(r["n"] for r in rows), "data": merge(rows)}], schema=PART)

    parts = stored(parts, "partial_results")
    last = parts.agg(F.max("part")).first()[0] or 0
    while last:
        parts = parts.groupBy("size", F.floor(F.col("part") / TOGETHER).alias("next")).applyInArrow(
            lambda key, table: join(table), PART_COLUMNS)
        last //= TOGETHER
    return parts


def _added(vectors: DataFrame, measure: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``measure`` over all vectors, which have one length."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = 0, 0
        for batch in batches:
            for matrix in _matrices(batch.column(0)):
                total, n = total + measure(matrix), n + len(matrix)
        if n:
            yield pa.record_batch([[TaskContext.get().partitionId()], [0], [n], [total.tobytes()]], schema=PART)

    def merge(rows: list[dict]) -> bytes:
        return sum(np.frombuffer(r["data"]) for r in rows).tobytes()

    return np.frombuffer(_combined(vectors.select("embedding").mapInArrow(work, PART_COLUMNS), merge).first()["data"])


def _packed(s: Spectrum) -> bytes:
    return s.sums.tobytes() + np.concatenate([s.mean, s.values, s.directions.ravel()]).tobytes()


def _unpacked(row: dict, kind: np.dtype) -> Spectrum:
    size = row["size"]
    rest = np.frombuffer(row["data"], offset=8 * size)
    return Spectrum(row["n"], np.frombuffer(row["data"], kind, size), rest[:size], rest[size:2 * size],
                    rest[2 * size:].reshape(size, size))


def spectrum(vectors: DataFrame) -> Spectrum | None:
    """The spectrum of all vectors of the most frequent length (the longer of equally frequent ones); None without any.

    Sums of whole numbers are exact.  ``values`` are variances, that is of the
    scatter over n, in falling order, and ``directions`` belong to them.
    """
    kind = np.dtype(np.int64 if "bigint" in dict(vectors.dtypes)["embedding"] else np.float64)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own: dict[int, Spectrum] = {}
        for batch in batches:
            for matrix in _matrices(batch.column(0)):
                matrix = matrix.astype(kind)
                own.setdefault(matrix.shape[1], Spectrum.empty(matrix[0])).add(matrix)
        for size, seen in own.items():
            yield pa.record_batch([[TaskContext.get().partitionId()], [size], [seen.n], [_packed(seen)]], schema=PART)

    def merge(rows: list[dict]) -> bytes:
        first, *others = (_unpacked(r, kind) for r in rows)
        for other in others:
            first.merge(other)
        return _packed(first)

    parts = _combined(vectors.select("embedding").mapInArrow(work, PART_COLUMNS), merge)
    best = parts.orderBy(F.desc("n"), F.desc("size")).first()
    if best is None:
        return None
    found = _unpacked(best.asDict(), kind)
    basis = np.linalg.qr(found.directions)[0]
    same = vectors.where(F.size("embedding") == best["size"])
    size, centred = best["size"], _centring(found)
    # The covariance in terms of the directions found is close to diagonal.
    scatter = _added(same, lambda m: ((x := centred(m) @ basis).T @ x).ravel()).reshape(size, size)
    values, turn = np.linalg.eigh((scatter + scatter.T) / (2 * found.n))
    return Spectrum(found.n, found.sums, found.sums / found.n, values[::-1], (basis @ turn)[:, ::-1])


def _centring(found: Spectrum) -> Callable[[np.ndarray], np.ndarray]:
    """What takes the mean off vectors; of whole numbers without rounding them before."""
    n, sums = found.n, found.sums
    return lambda matrix: (matrix.astype(sums.dtype) * n - sums) / n


def whiten(vectors: DataFrame, found: Spectrum, components: int = COMPONENTS) -> DataFrame:
    """(vec_id, embedding, whitened): each vector's first ``components`` components, each with variance 1.

    ``vectors`` are those ``found`` was made from, as ``complete`` gives them,
    or others; those of another length are left out.  Components without any
    variance are as well.
    """
    centred, scale = _centring(found), scaled_directions(found, components)
    types = {f.name: f.dataType.simpleString() for f in vectors.schema}

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                white = centred(next(_matrices(batch.column(1)))) @ scale
                lists = pa.ListArray.from_arrays(np.arange(len(white) + 1, dtype=np.int32) * white.shape[1], white.ravel())
                yield pa.record_batch([*batch.columns, lists], names=["vec_id", "embedding", "whitened"])

    return vectors.select("vec_id", "embedding").where(F.size("embedding") == len(found.mean)).mapInArrow(
        work, f"vec_id {types['vec_id']}, embedding {types['embedding']}, whitened array<double>")


def scaled_directions(found: Spectrum, components: int) -> np.ndarray:
    """The directions that have variance, over the square roots of their variances."""
    kept = int((found.values > FLAT * max(found.values[0], 0)).sum()) if found.values[0] > 0 else 0
    kept = min(kept, components)
    return found.directions[:, :kept] / np.sqrt(found.values[:kept])


def identity_error(vectors: DataFrame, found: Spectrum, components: int = COMPONENTS) -> float:
    """How far the covariance of the whitened vectors is from the identity, measured over all of them."""
    if not scaled_directions(found, components).size:
        return 0.0
    white = whiten(vectors, found, components).select(F.col("whitened").alias("embedding"))
    sums = _added(white, lambda m: m.sum(axis=0))
    mean = sums / found.n
    moments = _added(white, lambda m: ((m - mean).T @ (m - mean)).ravel()).reshape(len(mean), -1) / found.n
    return float(np.abs(moments - np.eye(len(mean))).max())


def whitening_report(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Whitened vectors of whole numbers, a row for each component, with what they rest on.

    Columns: vec_id, component (from 1, by falling variance), n (vectors used),
    deviation (sum over dimensions of (n * x - sum)^2; null if it exceeds a
    BIGINT), whitened, explained (share of the component in all variance),
    identity_error (see there).  Vectors that are null or empty, hold null or
    non-finite entries or have an unusual length give no row, nor do components
    without variance.
    """
    vectors = complete(vectors)
    found = spectrum(vectors)
    columns = {"n": "bigint", "deviation": "bigint", "whitened": "double", "explained": "double", "identity_error": "double"}
    if found is None or not scaled_directions(found, components).size:
        return vectors.select("vec_id", F.lit(0).alias("component"), *[F.lit(None).cast(t).alias(c) for c, t in columns.items()]).where("false")
    n, error = F.lit(found.n).cast("bigint"), identity_error(vectors, found, components)
    sums = F.array(*[F.lit(int(s)).cast("bigint") for s in found.sums])
    steps = F.zip_with("embedding", sums, lambda x, s: x * n - s)
    deviation = F.aggregate(steps, F.lit(0).cast("bigint"), lambda total, s: F.try_add(total, F.try_multiply(s, s)))
    share = F.array(*[F.lit(float(v)) for v in found.values / found.values.sum()]) if found.values.sum() > 0 else F.array()
    white = whiten(vectors, found, components).select("vec_id", deviation.alias("deviation"), F.posexplode("whitened").alias("k", "whitened"))
    return white.select("vec_id", (F.col("k") + 1).alias("component"), n.alias("n"), "deviation", "whitened",
                        F.get(share, F.col("k")).alias("explained"), F.lit(error).alias("identity_error"))
