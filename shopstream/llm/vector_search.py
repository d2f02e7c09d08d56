"""Exact search for the highest inner products, by the threshold algorithm over sorted lists.

Each block of vectors has a list for every dimension, sorted by that component. A query goes down all
lists at once, from the end that suits its own component's sign, and scores each vector that it meets
for the first time. What it has not met can't score more than the components reached in all lists
together; once this bound is under the k-th best score, the block is done.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SCALE = 1024
BLOCK_VECTORS, BLOCK_QUERIES = 8192, 1024
FOUND = "query_id long, vec_id long, score long"


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """Rows of whole numbers as a matrix; shorter vectors count as ending in zeros."""
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width))
    out[np.repeat(np.arange(len(column)), sizes), np.concatenate([np.arange(n) for n in sizes] or [[]]).astype(int)] = column.flatten().to_numpy()
    return out


def best_in_block(query: np.ndarray, vectors: np.ndarray, lists: np.ndarray, ids: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and scores of the ``k`` best vectors of a block, best first, ties by id. ``lists`` has the
    places of the vectors for each dimension, in ascending order of the component."""
    used = np.flatnonzero(query)
    weights, count = query[used], len(ids)
    ways = np.where(weights[:, None] > 0, lists[used][:, ::-1], lists[used])
    met = ids == own
    places, scores = np.empty(0, np.int64), np.empty(0)
    reached, depth = 0, 64
    while reached < count:
        upto = min(count, depth)
        now = np.zeros(count, bool)
        now[ways[:, reached:upto]] = True
        new = np.flatnonzero(now & ~met) if len(used) else np.flatnonzero(~met)
        met[new] = True
        places, scores = np.concatenate([places, new]), np.concatenate([scores, vectors[new] @ query])
        order = np.lexsort((ids[places], -scores))[:k]
        places, scores = places[order], scores[order]
        bound = weights @ vectors[ways[:, upto - 1], used]
        if len(places) == k and scores[-1] > bound:
            break
        reached, depth = upto, depth * 2
    return places, scores


def search(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: each query's ``k`` best vectors by inner product.

    Both tables have ``vec_id`` and ``embedding``, of which each component x counts as ``floor(1024 * x)``. A
    query does not find rows with its own id. Ties go to the smaller id. Vectors that are null or have
    a null or non-finite component take no part. Scores are exact below 2**53. Rows with equal ids are
    candidates of their own; a query id that occurs twice is searched once.
    """
    def whole(table: DataFrame) -> DataFrame:
        finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return table.where(F.col("vec_id").isNotNull() & F.coalesce(finite, F.lit(False))).select(
            "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("double")).alias("embedding"))

    vectors, queries = whole(vectors), whole(queries).dropDuplicates(["vec_id"])
    n_blocks = -(-max(1, vectors.count()) // BLOCK_VECTORS)
    n_chunks = -(-max(1, queries.count()) // BLOCK_QUERIES)

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    dealt = vectors.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)).cast("int")).withColumn("chunk", every(n_chunks))
    asked = queries.withColumn("chunk", F.pmod(F.xxhash64("vec_id"), F.lit(n_chunks)).cast("int")).withColumn("block", every(n_blocks))

    def find(query_table: pa.Table, table: pa.Table) -> pa.Table:
        found = [[], [], []]
        if query_table.num_rows and table.num_rows:
            both = [x.combine_chunks() for x in (query_table["embedding"], table["embedding"])]
            both = [x.chunk(0) if isinstance(x, pa.ChunkedArray) else x for x in both]
            width = int(max(np.diff(x.offsets.to_numpy()).max() for x in both))
            asked_rows, rows = (matrix(x, width) for x in both)
            ids = table["vec_id"].to_numpy()
            lists = np.argsort(rows, axis=0, kind="stable").T.copy()
            for name, query in zip(query_table["vec_id"].to_pylist(), asked_rows, strict=True):
                places, scores = best_in_block(query, rows, lists, ids, name, k)
                for column, values in zip(found, ([name] * len(places), ids[places], scores), strict=True):
                    column.extend(values)
        return pa.table({name: pa.array(np.array(x, np.int64)) for name, x in zip(("query_id", "vec_id", "score"), found, strict=True)})

    found = asked.groupBy("block", "chunk").cogroup(dealt.groupBy("block", "chunk")).applyInArrow(find, FOUND)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best vectors of ``embeddings`` for each of its rows whose id is divisible by 100."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return search(vectors, vectors.where("vec_id % 100 = 0"))
