"""Whitened embeddings: their strongest components, each with variance 1 and none correlated with another.

Each task keeps the eigendecomposition of the covariance of its vectors as they come (:mod:`.spectrum`); tasks'
results merge in a tree, so that nothing larger than a matrix travels. The eigenvectors found so are the basis
of a last pass over all vectors, whose covariance in that basis is almost diagonal; its small eigenproblem
removes what rounding left (Rayleigh-Ritz). The same pass, repeated, measures the result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.config import materialize, remove_path
from shopstream.llm.spectrum import Spectrum
from shopstream.llm.vector_search import matrix

SCALE = 256
#: Rows of a block, partial results that one task merges, and passes that refine at most.
BLOCK_ROWS, MERGED_AT_ONCE, PASSES = 8192, 32, 3
#: Covariance between whitened components at which refining ends.
EXACT = 1e-12
PARTIAL = "place long, part binary"
WHITENED = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def whole_numbers(vectors: DataFrame) -> DataFrame:
    """``(vec_id, x)`` with ``floor(256 * c)`` for every component c; rows with a null or non-finite one are left out."""
    finite = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return vectors.where(F.coalesce(finite, F.lit(False))).select(
        "vec_id", F.transform("embedding", lambda c: F.floor(c.cast("double") * SCALE).cast("long")).alias("x"))


def blocks(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Record batches, cut to :data:`BLOCK_ROWS`, with their vectors as a matrix."""
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK_ROWS):
            block = batch.slice(start, BLOCK_ROWS)
            yield block, matrix(pa.concat_arrays([block["x"]]), width)


def reduced(rows: DataFrame, begin: Callable, merge: Callable):
    """What ``begin(batches)`` gives in each task, as bytes, merged by ``merge(list of bytes)`` in a tree until one is left."""
    def start(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch([pa.array([TaskContext.get().partitionId()], pa.int64()), pa.array([begin(batches)], pa.binary())], ["place", "part"])

    def join(table: pa.Table) -> pa.Table:
        return pa.table({"place": pa.array([table["place"][0].as_py() // MERGED_AT_ONCE], pa.int64()), "part": pa.array([merge(table["part"].to_pylist())], pa.binary())})

    parts, path = materialize(rows.mapInArrow(start, PARTIAL), "embedding-parts")
    count = parts.count()
    while count > MERGED_AT_ONCE:
        merged, merged_path = materialize(parts.groupBy(F.floor(F.col("place") / MERGED_AT_ONCE)).applyInArrow(join, PARTIAL), "embedding-parts")
        remove_path(rows.sparkSession, path)
        parts, path, count = merged, merged_path, merged.count()
    found = [bytes(r.part) for r in parts.orderBy("place").collect()]
    remove_path(rows.sparkSession, path)
    return merge(found) if found else None


def packed(spectrum: Spectrum) -> bytes:
    return np.array([spectrum.count], np.int64).tobytes() + spectrum.sums.astype(np.int64).tobytes() + spectrum.values.tobytes() + spectrum.vectors.tobytes()


def unpacked(body: bytes, width: int) -> Spectrum:
    whole = np.frombuffer(body, np.int64, width + 1)
    values = np.frombuffer(body, float, offset=8 * (width + 1))
    return Spectrum(int(whole[0]), whole[1:].copy(), values[:width].copy(), values[width:].reshape(width, width).copy())


def spectrum(rows: DataFrame, width: int) -> Spectrum:
    """Number, sums, eigenvalues and eigenvectors of the scatter of ``x`` in all rows."""
    def begin(batches: Iterator[pa.RecordBatch]) -> bytes:
        found = Spectrum.empty(width)
        for _, block in blocks(batches, width):
            found.add_rows(block.astype(np.int64))
        return packed(found)

    def merge(parts: list[bytes]) -> bytes:
        found = Spectrum.empty(width)
        for part in parts:
            found.merge(unpacked(part, width))
        return packed(found)

    body = reduced(rows, begin, merge)
    return unpacked(body, width) if body else Spectrum.empty(width)


def covariance(rows: DataFrame, mean: np.ndarray, basis: np.ndarray, count: int) -> np.ndarray:
    """Covariance of all rows' ``x`` in the directions that ``basis`` has as columns."""
    size = basis.shape[1]

    def begin(batches: Iterator[pa.RecordBatch]) -> bytes:
        total = np.zeros((size, size))
        for _, block in blocks(batches, len(mean)):
            seen = (block - mean) @ basis
            total += seen.T @ seen
        return total.tobytes()

    body = reduced(rows, begin, lambda parts: sum(np.frombuffer(x) for x in parts).tobytes())
    return np.frombuffer(body).reshape(size, size) / count


def deviations(x: np.ndarray, count: int, sums: np.ndarray) -> pa.Array:
    """``sum((count * x - sums)**2)`` of each row, exact; null if it has over 64 bits."""
    whole = x.astype(np.int64)
    if len(x) and np.square(np.abs(x * float(count) - sums)).sum(1).max() < 2.0**62:
        return pa.array(np.square(whole * count - sums).sum(1), pa.int64())
    exact = [sum((count * a - b) ** 2 for a, b in zip(row, sums.tolist(), strict=True)) for row in whole.tolist()]
    return pa.array([d if d < 2**63 else None for d in exact], pa.int64())


def whiten(vectors: DataFrame, components: int = 4) -> DataFrame:
    """``(vec_id, component, n, deviation, whitened, explained, identity_error)`` for each vector and component.

    ``vectors`` has ``vec_id`` and ``embedding``, of which a component c counts as ``floor(256 * c)``. The covariance is
    that of the ``n`` different vectors, however often each occurs. ``component`` numbers from 1 by falling variance,
    of which ``explained`` is its share. ``deviation`` is n**2 times the squared distance from the mean (null beyond 64
    bits). ``identity_error`` is the largest difference between the covariance of ``whitened`` and the identity.

    Null vectors and those with a null or non-finite component have no rows; shorter ones count as ending in zeros;
    repeated rows and ids each have their rows; other columns are left out. In directions in which nothing varies
    ``whitened`` and ``explained`` are 0. There are no more components than dimensions, and none without vectors.
    """
    rows = whole_numbers(vectors)
    distinct, _ = materialize(rows.select("x").distinct(), "distinct-embeddings")
    width = distinct.agg(F.max(F.size("x"))).first()[0] or 0
    if not width:
        return vectors.sparkSession.createDataFrame([], WHITENED)
    found = spectrum(distinct, width)
    count, sums, mean = found.count, found.sums, found.sums / found.count
    basis = np.linalg.qr(found.vectors[:, ::-1])[0]
    for _ in range(PASSES):
        variances, turn = np.linalg.eigh(covariance(distinct, mean, basis, count))
        variances, basis = variances[::-1].clip(0), basis @ turn[:, ::-1]
        kept = min(components, width)
        varied = variances[:kept] > 1e-13 * max(variances[0], 1e-300)
        whitener = basis[:, :kept] * np.where(varied, 1 / np.sqrt(np.where(varied, variances[:kept], 1)), 0)
        error = float(np.abs(covariance(distinct, mean, whitener, count) - np.diag(varied.astype(float))).max())
        if error <= EXACT:
            break
    explained = np.where(varied, variances[:kept] / max(variances.sum(), 1e-300), 0)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, block in blocks(batches, width):
            n = len(block)
            row = pa.array(np.repeat(np.arange(n), kept))
            yield pa.record_batch({
                "vec_id": batch["vec_id"].take(row), "component": np.tile(np.arange(1, kept + 1, dtype=np.int32), n),
                "n": np.full(n * kept, count), "deviation": deviations(block, count, sums).take(row),
                "whitened": ((block - mean) @ whitener).ravel(), "explained": np.tile(explained, n), "identity_error": np.full(n * kept, error)})

    return rows.mapInArrow(project, WHITENED)


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vector of ``embeddings`` in its four strongest components, whitened."""
    return whiten(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
