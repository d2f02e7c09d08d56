"""Removal of repeated lines, judged by overlapping windows of three consecutive lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LINES = 3


def remove_repeated_lines(docs: DataFrame, size: int = LINES) -> DataFrame:
    """``(doc_id, text, n_lines, n_removed)``: documents without lines that repeat earlier ones.

    Every run of ``size`` consecutive lines is a window. Of equal windows, the first by ``doc_id`` and place
    stays; the lines of all others are removed, where covered places of overlapping windows merge. A window that
    overlaps the first one of its kind in the same document is not a repeat. Documents with fewer
    lines have no window. A null text stays null and has no lines; a row with a null id keeps all. Rows with
    equal ids and texts count as one document. Other columns are not returned.
    """
    key = ["doc_id", "stamp"]
    split = docs.select("doc_id", F.xxhash64("text").alias("stamp"), "text", F.split("text", "\n").alias("lines"))
    starts = F.when(F.size("lines") >= size, F.sequence(F.lit(1), F.size("lines") - size + 1))
    # two hashes, of the window read forwards and backwards, make equal ones of different lines unlikely
    both = F.transform(starts, lambda i: F.struct(i.alias("at"), F.xxhash64(F.slice("lines", i, size)).alias("one"),
                                                  F.xxhash64(F.reverse(F.slice("lines", i, size)), F.lit(size)).alias("two")))
    windows = (split.where("doc_id is not null").select(*key, F.explode(both).alias("window"))
               .select(*key, "window.*"))
    first = (windows.groupBy("one", "two").agg(F.min(F.struct("doc_id", "stamp", "at")).alias("first"), F.count("*").alias("n"))
             .where("n > 1").drop("n"))
    own = (F.col("doc_id") == F.col("first.doc_id")) & (F.col("stamp") == F.col("first.stamp"))
    later = windows.join(first, ["one", "two"]).where(~(own & (F.col("at") < F.col("first.at") + size)))
    gone = later.groupBy(*key).agg(F.sort_array(F.collect_set("at")).alias("gone"))
    covered = F.array_distinct(F.flatten(F.transform("gone", lambda i: F.sequence(i, i + size - 1))))
    marked = split.join(gone, key, "left").withColumn("gone", F.coalesce(covered, F.array().cast("array<int>")))
    places = F.array_except(F.sequence(F.lit(1), F.size("lines")), "gone")  # by hashing, so long documents take linear time
    kept = F.when(F.col("lines").isNotNull(), F.transform(places, lambda i: F.get("lines", i - 1)))
    return marked.select("doc_id", F.array_join(kept, "\n").alias("text"), F.greatest(F.size("lines"), F.lit(0)).cast("long").alias("n_lines"),
                         F.size("gone").cast("long").alias("n_removed"))


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Texts of ``documents`` without repeated runs of three lines."""
    return remove_repeated_lines(spark.read.parquet(f"{data_dir}/documents.parquet"))
