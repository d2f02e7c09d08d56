"""Sale rows (order lines with their order) and everything built on them: the searchable
sale-detail table, keyword search with paging and pies, and product and province figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopstream.functions.text import casefold, contains_all, search_terms

MONEY = "decimal(18,2)"

SALE_COLUMNS = ["order_detail_id", "order_id", "user_id", "province_id", "sku_id", "sku_name", "order_price",
                "sku_num", "total_amount", "create_date", "create_hour"]

WIDE_COLUMNS = ["order_detail_id", "order_id", "user_id", "sku_id", "sku_name", "sku_price", "sku_num",
                "sku_tm_id", "category3_id", "province_id", "user_gender", "user_age", "user_level", "dt"]

# what a page of search results shows of each line
PAGE_COLUMNS = ["order_detail_id", "order_id", "user_id", "sku_id", "sku_name", "sku_price", "sku_num", "user_gender",
                "user_age", "user_level", "sku_tm_id", "dt"]


def sale_rows(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Every decoded line whose order_id is a decoded order id, whenever either arrived.

    Columns: order_detail_id, order_id, user_id, province_id, sku_id, sku_name, order_price,
    sku_num, total_amount, create_date, create_hour, dt, order_time (the order entry's commit time)
    and arrival_time (the line's). A shuffle join on the order id: an order has a handful of lines,
    so no key is hot.
    """
    o = orders.select(F.col("id").alias("_oid"), "user_id", "province_id", "total_amount", "create_date",
                      "create_hour", F.col("execute_time").alias("order_time"))
    l = lines.select(F.col("id").alias("order_detail_id"), "order_id", "sku_id", "sku_name", "order_price",
                     "sku_num", "arrival_time")
    return (l.join(o, l["order_id"] == o["_oid"]).drop("_oid")
            .withColumn("dt", F.col("create_date")))


def order_detail_join(rows: DataFrame) -> DataFrame:
    return rows.select(*SALE_COLUMNS)


def full_years(birthday, on_date):
    """Completed years from ``birthday`` to ``on_date`` (both DATE)."""
    before_birthday = ((F.month(on_date) < F.month(birthday))
                       | ((F.month(on_date) == F.month(birthday)) & (F.dayofmonth(on_date) < F.dayofmonth(birthday))))
    return (F.year(on_date) - F.year(birthday) - F.when(before_birthday, 1).otherwise(0)).cast("int")


def sale_detail_wide(rows: DataFrame, users: DataFrame, skus: DataFrame) -> DataFrame:
    """Sale rows with the buyer's gender (upper case), age on the order day and level, and the
    product's brand and category.

    ``users`` is the current user dimension (snapshot with captured changes applied). Users join
    on the id as a 64-bit integer (shuffle join; adaptive execution splits a hot buyer); the fixed
    product table is small enough for the planner's size-checked broadcast.
    """
    u = users.select(F.col("id").alias("_uid"), F.upper("gender").alias("user_gender"), "birthday",
                     "user_level")
    s = skus.select(F.col("id").alias("_sid"), F.col("tm_id").alias("sku_tm_id"), "category3_id")
    joined = (rows.join(u, F.col("user_id").try_cast("bigint") == F.col("_uid"), "left")
              .join(s, F.col("sku_id").try_cast("bigint") == F.col("_sid"), "left"))
    day = F.try_to_date("dt", "yyyy-MM-dd")
    return joined.select(
        "order_detail_id", "order_id", "user_id", "sku_id", "sku_name", F.col("order_price").alias("sku_price"),
        "sku_num", "sku_tm_id", "category3_id", "province_id", "user_gender",
        full_years(F.col("birthday"), day).alias("user_age"), "user_level", "dt")


def write_sale_detail(wide: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write the sale-detail table partitioned by dt, so a day's search reads one folder."""
    (wide.write.mode(mode).option("partitionOverwriteMode", "dynamic")
     .partitionBy("dt").parquet(path))


def read_sale_detail(spark: SparkSession, path: str) -> DataFrame:
    """The table that :func:`write_sale_detail` wrote; a filter on ``dt`` reads only that day's folder."""
    return spark.read.parquet(path).withColumn("dt", F.col("dt").cast("string"))


def search(wide: DataFrame, dt: str, keyword: str | None) -> DataFrame:
    """Rows of day ``dt`` whose sku_name contains every term of ``keyword`` ignoring case.

    The day filter prunes partitions (or pushes down) first; only that day's names are case-folded.
    """
    terms = search_terms(keyword)
    day = wide.where(F.col("dt") == F.lit(dt))
    if not terms:
        return day
    return day.where(contains_all(casefold(F.col("sku_name")), terms))


def page(matches: DataFrame, start: int, size: int) -> DataFrame:
    """Positions ``start`` .. ``start + size - 1`` of the matches ordered by order_detail_id as a
    64-bit integer, with the total match count on every row.

    ``orderBy().offset().limit()`` plans a bounded top-(start + size) per task, never a global sort
    in one partition; the total is a scalar subquery.
    """
    if start < 0 or size < 0:
        raise ValueError("start and size must be non-negative")
    total = matches.agg(F.count(F.lit(1))).scalar()
    key = [F.col("order_detail_id").try_cast("bigint"), F.col("order_detail_id")]
    rows = matches.orderBy(*key).offset(start).limit(size)
    w = Window.orderBy(*key)
    return rows.select((F.lit(start) + F.row_number().over(w) - 1).cast("bigint").alias("position"),
                       *matches.columns, total.alias("total"))


def age_band(age):
    return (F.when(age.isNull(), F.lit("unknown")).when(age < 20, F.lit("<20"))
            .when(age < 30, F.lit("20-29")).otherwise(F.lit(">=30")))


def share_by(matches: DataFrame, label, name: str) -> DataFrame:
    """Matching lines per label and their share of all matches (shares sum to 1)."""
    counts = matches.groupBy(label.alias(name)).agg(F.count(F.lit(1)).alias("lines"))
    return counts.select(name, "lines", (F.col("lines") / F.sum("lines").over(Window.partitionBy())).alias("share"))


def age_band_share(matches: DataFrame) -> DataFrame:
    return share_by(matches, age_band(F.col("user_age")), "band")


def gender_share(matches: DataFrame) -> DataFrame:
    return share_by(matches, F.coalesce(F.col("user_gender"), F.lit("unknown")), "gender")


def sales_by_province(rows: DataFrame, provinces: DataFrame) -> DataFrame:
    """Units and lines per order province, with the province name."""
    agg = rows.groupBy("province_id").agg(F.try_sum("sku_num").alias("units"), F.count(F.lit(1)).alias("lines"))
    names = provinces.select(F.col("id").alias("_pid"), "name")
    return (agg.join(names, F.col("province_id").try_cast("bigint") == F.col("_pid"), "left")
            .select("province_id", "name", "units", "lines"))


def _line_amount():
    return F.try_multiply(F.col("order_price"), F.col("sku_num")).try_cast(MONEY)


def user_sku_daily(rows: DataFrame) -> DataFrame:
    """Units, distinct orders and amount per (dt, user_id, sku_id)."""
    return rows.groupBy("dt", "user_id", "sku_id").agg(
        F.try_sum("sku_num").alias("sku_num"), F.count_distinct("order_id").alias("order_count"),
        F.try_sum(_line_amount()).try_cast(MONEY).alias("order_amount"))


def order_line_reconcile(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Each order's line count and line amount against its total.

    Lines are pre-aggregated per order_id before the join, so the join sees one row per order.
    """
    per_order = lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"), F.try_sum(_line_amount()).try_cast(MONEY).alias("lines_amount"))
    o = orders.select(F.col("id").alias("order_id"), F.col("create_date").alias("dt"), "total_amount")
    return (per_order.join(o, "order_id")
            .select("order_id", "dt", "lines", "lines_amount", "total_amount",
                    (F.col("total_amount") - F.col("lines_amount")).try_cast(MONEY).alias("difference")))


def sku_daily_units(rows: DataFrame) -> DataFrame:
    """Units (NULL quantity as 0) and amount per (dt, sku_id)."""
    return rows.groupBy("dt", "sku_id").agg(
        F.try_sum(F.coalesce("sku_num", F.lit(0))).alias("units"), F.try_sum(_line_amount()).try_cast(MONEY).alias("amount"))


def sku_topk_daily(rows: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` products per day by units, ties by sku_id as a 64-bit integer."""
    w = Window.partitionBy("dt").orderBy(F.desc("units"), F.col("sku_id").try_cast("bigint"), F.col("sku_id"))
    return (sku_daily_units(rows).withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k).select("dt", "rank", "sku_id", "units", "amount"))


def sku_heavy_hitters(rows: DataFrame, share: float = 0.01) -> DataFrame:
    """Products with at least ``share`` of a day's units, with their units and the day's units.

    Counts are exact: per-(day, product) sums are combined map-side, and the per-day total comes
    from the same small aggregate, so the result needs no sketch to stay bounded.
    """
    per = rows.groupBy("dt", "sku_id").agg(F.try_sum(F.coalesce("sku_num", F.lit(0))).alias("units"))
    day = Window.partitionBy("dt")
    return (per.withColumn("day_units", F.try_sum("units").over(day))
            .where(F.col("units") >= F.lit(share) * F.col("day_units"))
            .select("dt", "sku_id", F.col("units").cast("double").alias("units_estimate"),
                    F.col("day_units").cast("bigint").alias("day_units")))
