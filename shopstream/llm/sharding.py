"""Shards of nearly equal size, with equal texts in the same shard, by longest-processing-time scheduling.

Groups of equal texts are taken from the largest to the smallest, and each goes to the shard that holds the
least so far, which a heap gives. A corpus has too many groups to schedule one by one, and almost all are tiny
beside a shard. So a group that holds more than its share (the corpus divided by ``BUNDLES`` for each shard)
is scheduled by itself, and the others travel in bundles by hash. There can't be more of either than bundles,
whatever the corpus, and the last one placed sets how far apart two shards can be.
"""

from __future__ import annotations

import heapq

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopstream.config import materialize

#: Bundles for each shard, and rows that one task numbers.
BUNDLES, NUMBERED_ROWS = 4096, 1_000_000


def schedule(sizes: list[int], shards: int) -> list[int]:
    """A shard for each size: the largest first, always to the least loaded shard, ties to the earlier one."""
    heap = [(0, shard) for shard in range(shards)]
    placed = [0] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        load, placed[i] = heap[0]
        heapq.heapreplace(heap, (load + sizes[i], placed[i]))
    return placed


def with_shards(rows: DataFrame, shards: int, bundles: int = BUNDLES) -> DataFrame:
    """``rows`` (``kin`` long: rows with the same value stay together; ``size`` long) with ``shard``.

    Rows are not shuffled: only a total for each value is, and two tables of at most ``shards * bundles`` rows are broadcast.
    """
    spark, count = rows.sparkSession, shards * bundles
    bundle = F.pmod("kin", F.lit(count))
    total = rows.agg(F.sum("size")).first()[0] or 0
    alone = F.col("size") * F.lit(count) > F.lit(total)
    items = (rows.groupBy("kin").agg(F.sum("size").alias("size"))
             .groupBy(alone.alias("alone"), F.when(alone, F.col("kin")).otherwise(bundle).alias("item")).agg(F.sum("size").alias("size")))
    found = sorted((r.alone, r.item, r.size) for r in items.collect())
    placed = schedule([size for *_, size in found], shards)

    def places(by_itself: bool, name: str) -> DataFrame:
        chosen = [(item, shard) for (flag, item, _), shard in zip(found, placed, strict=True) if flag == by_itself]
        columns = zip(*chosen, strict=True) if chosen else ([], [])
        return F.broadcast(spark.createDataFrame(pa.table([pa.array(x, kind) for x, kind in zip(columns, (pa.int64(), pa.int32()), strict=True)],
                                                          names=[name, f"{name}_shard"])))

    return (rows.withColumn("bundle", bundle).join(places(True, "kin"), "kin", "left").join(places(False, "bundle"), "bundle", "left")
            .withColumn("shard", F.coalesce("kin_shard", "bundle_shard")).drop("bundle", "kin_shard", "bundle_shard"))


def with_slots(rows: DataFrame) -> DataFrame:
    """``rows`` (``doc_id``, ``shard``) with ``slot``: their number in the shard, from 0 without gaps.

    A shard is numbered in pieces by hash of the id, each after the rows of the pieces before it.
    """
    pieces = max(1, rows.count() // NUMBERED_ROWS)
    rows = rows.withColumn("piece", F.pmod(F.xxhash64("doc_id"), F.lit(pieces)))
    upto = Window.partitionBy("shard").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    before = rows.groupBy("shard", "piece").count().select("shard", "piece", F.coalesce(F.sum("count").over(upto), F.lit(0)).alias("before"))
    number = F.row_number().over(Window.partitionBy("shard", "piece").orderBy("doc_id"))
    return rows.withColumn("number", number).join(before, ["shard", "piece"]).withColumn("slot", F.col("before") + F.col("number") - 1).drop("piece", "before", "number")


def text_sizes(text: str = "text") -> list:
    """``size`` (UTF-8 bytes and 1 for the text's end; null has no bytes) and ``kin``, equal for equal texts. Null counts as empty."""
    whole = F.coalesce(F.col(text), F.lit(""))
    return [(F.octet_length(whole) + 1).cast("long").alias("size"), F.xxhash64(whole).alias("kin")]


def shard_documents(docs: DataFrame, shards: int = 16, bundles: int = BUNDLES) -> DataFrame:
    """``(doc_id, size, text_crc32, shard, slot)`` for every row of ``docs`` (``doc_id``, ``text``).

    Shards number from 0. Null texts count as empty ones, repeated rows each have a slot, other columns are left out,
    and no rows give no rows. Fewer groups than shards leave shards empty.
    """
    facts = docs.select("doc_id", *text_sizes(), F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"))
    facts, _ = materialize(facts, "document-sizes")
    return with_slots(with_shards(facts, shards, bundles)).select("doc_id", "size", "text_crc32", "shard", "slot")


def write_shards(docs: DataFrame, path: str, shards: int = 16) -> None:
    """Writes ``docs`` as Parquet with a folder ``shard=N`` for each shard. A column ``shard`` of its own is replaced."""
    rows = docs.drop("shard").select(F.struct("*").alias("doc"), *text_sizes())
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = F.pmod(F.xxhash64("doc.doc_id"), F.lit(-(-parts // shards)))
    with_shards(rows, shards).repartition(parts, "shard", spread).select("doc.*", "shard").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each row of ``documents`` with its place in one of 16 shards of nearly equal bytes."""
    found = shard_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
