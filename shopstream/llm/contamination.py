"""Passages of evaluation benchmarks in training documents, found with Spark's own functions.

The benchmark's windows of words are a small set of hashes that every task holds. Each window of a
document is looked up in it; the few hits are then compared word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WINDOW_WORDS = 10
#: With more windows in the benchmark, documents' windows are joined with them instead.
HELD_WINDOWS = 100_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: str) -> Column:
    """Words of a text: runs of ASCII digits and letters, A-Z lower-cased, and all signs beyond ASCII."""
    plain = F.length(text) == F.octet_length(text)
    lower = F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))
    return F.array_remove(F.split(F.coalesce(lower, F.lit("")), SEPARATORS), "")


def window_starts(size: int) -> Column:
    """Places of all windows of ``size`` words in the column ``words``, from 1."""
    last = F.size("words") - size + 1
    return F.when(last > 0, F.sequence(F.lit(1), last)).otherwise(F.array().cast("array<int>"))


def windows_of(size: int, hashes: list[int] | None = None) -> Column:
    """Place, size and words of the windows of the column ``words``, or of those with one of ``hashes``."""
    starts = window_starts(size)
    if hashes is not None:
        starts = F.filter(starts, lambda i: F.xxhash64(F.slice("words", i, size)).isin(hashes))
    return F.transform(starts, lambda i: F.struct(
        i.alias("at"), F.lit(size).alias("size"), F.slice("words", i, size).alias("window")))


def contamination(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """``(doc_id, n_words, n_hit, items)``: what each row of ``docs`` has of the benchmark's texts.

    A window is ``size`` consecutive words of an item; a shorter item is one window. ``n_hit`` counts the
    document's words inside any such window, ``items`` lists the ids of the items they are from. Null and
    empty texts have no words. Rows with equal ids are judged each for itself. Other columns are not returned.
    """
    items = benchmark.select("item_id", words("text").alias("words")).where(F.size("words") > 0)
    length = F.least(F.lit(size), F.size("words"))
    windows = items.select("item_id", length.alias("size"), F.explode(F.expr(
        f"transform(sequence(1, greatest(1, size(words) - {size - 1})), i -> slice(words, i, {size}))")).alias("window"))
    windows = windows.distinct().withColumn("hash", F.xxhash64("window"))
    counts = {row.size: row["count"] for row in windows.groupBy("size").count().collect()}
    texts = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", words("text").alias("words"))
    n_words = F.size("words").alias("n_words")
    held = sum(counts.values()) <= HELD_WINDOWS
    parts = []
    for n in sorted(counts):
        hashes = [row.hash for row in windows.where(F.col("size") == n).select("hash").distinct().collect()] if held else None
        parts.append(windows_of(n, hashes))
    found = texts.withColumn("found", F.concat(*parts) if parts else windows_of(size, [0]))
    each = found.select("row", "doc_id", n_words, F.explode_outer("found").alias("hit"))
    matched = each.join(windows.select("item_id", "window"), F.col("hit.window") == F.col("window"), "left")
    real = F.col("window").isNotNull()
    grouped = matched.groupBy("row", "doc_id", "n_words").agg(
        F.collect_set(F.when(real, F.struct("hit.at", "hit.size"))).alias("spans"), F.collect_set("item_id").alias("items"))
    covered = F.array_distinct(F.flatten(F.transform("spans", lambda s: F.sequence(s["at"], s["at"] + s["size"] - 1))))
    return grouped.select("doc_id", F.col("n_words").cast("long"), F.size(covered).cast("long").alias("n_hit"), "items")


def decontaminate(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """The rows of ``docs`` whose id no contaminated row has, with all their columns; null ids stay."""
    bad = contamination(docs, benchmark, size).where("n_hit > 0").select("doc_id").distinct()
    return docs.join(bad, "doc_id", "left_anti").select(docs.columns)


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of ``benchmark`` in ``documents``."""
    found = contamination(*(spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "benchmark")))
    names = F.array_join(F.array_sort(F.transform("items", lambda x: x.cast("string"))), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(names, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
