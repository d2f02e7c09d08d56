"""Keyword index of sale details: searches read one day's words instead of all its product names.

Lines of a day lie in parts by ranges of their ids, in the order in which searches show them. A part is bounded, whatever the
day holds. The index has, for each day, word and part, the lines whose product name has the word. Counts per part tell where
a page of results begins, so any page reads only its own parts of the lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopstream.functions.text import casefold, search_terms

#: Ids of a part, and the part of lines whose id is no 64-bit integer, which come last.
PART_IDS, LAST_PART = 65_536, 2**62


def id_order(name: str = "order_detail_id") -> list[Column]:
    """Lines by id as a 64-bit integer, then by code point; other ids last."""
    return [F.col(name).try_cast("bigint").asc_nulls_last(), F.col(name)]


def part_of(line_id: str = "order_detail_id") -> Column:
    number = F.col(line_id).try_cast("bigint")
    return F.coalesce(F.shiftright(number, 16), F.lit(LAST_PART)).alias("part")


def words_of_names(wide: DataFrame) -> DataFrame:
    """(sku_name, word) for each different name: its parts between white space, case-folded."""
    names = wide.select("sku_name").where("sku_name is not null").distinct()
    words = F.split(casefold(F.col("sku_name")), r"[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+")
    return names.select("sku_name", F.explode(F.array_distinct(words)).alias("word")).where("word != ''")


def postings(wide: DataFrame) -> DataFrame:
    """(dt, word, part, lines, order_detail_ids), the ids in order. A line counts once for each word of its name."""
    lines = wide.where("order_detail_id is not null").select("dt", part_of(), "order_detail_id", "sku_name")
    key = F.struct(F.col("order_detail_id").try_cast("bigint"), "order_detail_id")
    found = F.array_sort(F.collect_set(key))
    return (lines.join(words_of_names(wide), "sku_name").groupBy("dt", "word", "part").agg(found.alias("found"))
            .select("dt", "word", "part", F.size("found").cast("bigint").alias("lines"), F.transform("found", lambda x: x["order_detail_id"]).alias("order_detail_ids")))


def daily_words(index: DataFrame) -> DataFrame:
    """(dt, word, lines, order_detail_ids) over all parts."""
    parts = F.array_sort(F.collect_list(F.struct("part", "order_detail_ids")))
    return index.groupBy("dt", "word").agg(F.sum("lines").alias("lines"), F.flatten(F.transform(parts, lambda x: x["order_detail_ids"])).alias("order_detail_ids"))


def write_index(wide: DataFrame, path: str) -> None:
    """Write the lines, by day and part, and the index, by day, into the new folder ``path``."""
    wide.withColumn("part", part_of()).repartition("dt", "part").write.partitionBy("dt", "part").parquet(f"{path}/lines")
    postings(wide).repartition("dt").sortWithinPartitions("dt", "word").write.partitionBy("dt").parquet(f"{path}/words")


def _day(spark: SparkSession, path: str, table: str, dt: str) -> DataFrame:
    return spark.read.option("basePath", f"{path}/{table}").parquet(f"{path}/{table}").where(F.col("dt") == F.lit(dt)).withColumn("dt", F.col("dt").cast("string"))


def found_ids(spark: SparkSession, path: str, dt: str, terms: list[str]) -> DataFrame:
    """(part, order_detail_id) of the day's lines whose words hold every term. A term is found inside a word."""
    words = _day(spark, path, "words", dt)
    hits = [F.when(F.contains("word", F.lit(term)), F.lit(i)) for i, term in enumerate(terms)]
    each = words.select("part", "order_detail_ids", F.explode(F.array_compact(F.array(*hits))).alias("term"))
    lines = each.select("part", "term", F.explode("order_detail_ids").alias("order_detail_id"))
    return lines.groupBy("part", "order_detail_id").agg(F.count_distinct("term").alias("terms")).where(F.col("terms") == len(terms)).drop("terms")


def search(spark: SparkSession, path: str, dt: str, keyword: str | None) -> DataFrame:
    """The lines of day ``dt`` whose product name holds every term of ``keyword``, whatever the case."""
    lines, terms = _day(spark, path, "lines", dt), list(dict.fromkeys(search_terms(keyword)))
    return (lines.join(found_ids(spark, path, dt, terms), ["part", "order_detail_id"], "left_semi") if terms else lines).drop("part")


def page(spark: SparkSession, path: str, dt: str, keyword: str | None, start: int, size: int) -> DataFrame:
    """Matches ``start`` to ``start + size - 1`` of the search in order of their ids, with ``position`` and the ``total`` of all matches.

    The matches of each part are counted first; only parts that the page touches are read and sorted.
    """
    if start < 0 or size < 0:
        raise ValueError("start and size must be non-negative")
    lines, terms = _day(spark, path, "lines", dt), list(dict.fromkeys(search_terms(keyword)))
    found = found_ids(spark, path, dt, terms) if terms else lines.select("part", "order_detail_id")
    counts, before, touched, skipped = found.groupBy("part").count().orderBy("part").collect(), 0, [], 0
    for part, count in counts:
        if before + count > start and before < start + size:
            skipped = skipped if touched else before
            touched.append(part)
        before += count
    rows = lines.where(F.col("part").isin(touched))
    if terms:
        rows = rows.join(found.where(F.col("part").isin(touched)), ["part", "order_detail_id"], "left_semi")
    shown = rows.drop("part").orderBy(*id_order()).offset(max(0, start - skipped)).limit(size)
    position = F.lit(start - 1) + F.row_number().over(Window.orderBy(*id_order()))
    return shown.select(position.cast("bigint").alias("position"), "*", F.lit(before).cast("bigint").alias("total"))
