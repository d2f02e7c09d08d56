"""Jobs over sale rows: the sale-detail table, keyword search, pies and product figures.

Search jobs take ``dt`` and ``keyword`` (and ``start``/``size`` for paging); the defaults are a
sample request of the dashboard. Given the path of a table that ``store_sale_detail`` wrote as ``stored``,
they read one day of it; without one they derive the sale details from the change log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopstream.config import materialize, remove_path
from shopstream.operators import baskets as B
from shopstream.operators import cdc as C
from shopstream.operators import sales as S
from shopstream.operators import search_index as X
from shopstream.sources import tables as T

SAMPLE_DAY = "2026-03-09"


# image columns sale rows read
ORDER_COLUMNS = ["id", "user_id", "province_id", "total_amount", "create_time"]
LINE_COLUMNS = ["id", "order_id", "sku_id", "sku_name", "order_price", "sku_num"]


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    entries = T.binlog_entries(spark, data_dir)
    return S.sale_rows(C.decode_lines(entries, LINE_COLUMNS), C.decode_orders(entries, ORDER_COLUMNS))


def wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    entries = T.binlog_entries(spark, data_dir)
    users = C.current_users(T.user_info(spark, data_dir), entries)
    return S.sale_detail_wide(_rows(spark, data_dir), users, T.sku_info(spark, data_dir))


def order_detail_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every captured line with its captured order, with no time bound."""
    return S.order_detail_join(_rows(spark, data_dir))


def sale_detail_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale rows with buyer gender, age and level and product brand and category."""
    return wide_table(spark, data_dir)


def store_sale_detail(spark: SparkSession, data_dir: str, path: str) -> None:
    """Write the sale details by day for the search jobs; days written before are replaced."""
    S.write_sale_detail(wide_table(spark, data_dir), path)


def _matches(spark: SparkSession, data_dir: str, dt: str, keyword: str, stored: str | None) -> DataFrame:
    wide = S.read_sale_detail(spark, stored) if stored else wide_table(spark, data_dir)
    return S.search(wide, dt, keyword)


def sale_detail_search(spark: SparkSession, data_dir: str, dt: str = SAMPLE_DAY,
                       keyword: str = "nova PHONE", stored: str | None = None) -> DataFrame:
    """One day's sale-detail rows whose product name holds every keyword term."""
    return _matches(spark, data_dir, dt, keyword, stored)


def sale_detail_page(spark: SparkSession, data_dir: str, dt: str = SAMPLE_DAY, keyword: str = "nova",
                     start: int = 10, size: int = 10, stored: str | None = None) -> DataFrame:
    """One page of search results with the total match count."""
    return S.page(_matches(spark, data_dir, dt, keyword, stored).select(*S.PAGE_COLUMNS), start, size)


def sale_search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines of each day that have each word in their product name."""
    return X.daily_words(X.postings(wide_table(spark, data_dir)))


def store_search_index(spark: SparkSession, data_dir: str, path: str) -> None:
    """Write the sale details and their keyword index for :func:`search_index.search` and :func:`search_index.page`."""
    wide, written = materialize(wide_table(spark, data_dir), "sale-details")
    X.write_index(wide, path)
    remove_path(spark, written)


def age_band_share(spark: SparkSession, data_dir: str, dt: str = SAMPLE_DAY, keyword: str = "nova",
                   stored: str | None = None) -> DataFrame:
    """Matching lines per buyer age band and their share."""
    return S.age_band_share(_matches(spark, data_dir, dt, keyword, stored))


def gender_share(spark: SparkSession, data_dir: str, dt: str = SAMPLE_DAY, keyword: str = "nova",
                 stored: str | None = None) -> DataFrame:
    """Matching lines per buyer gender and their share."""
    return S.gender_share(_matches(spark, data_dir, dt, keyword, stored))


def sales_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units sold and lines per province."""
    return S.sales_by_province(_rows(spark, data_dir), T.base_province(spark, data_dir))


def user_sku_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units, distinct orders and amount per day, buyer and product."""
    return S.user_sku_daily(_rows(spark, data_dir))


def order_line_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order's total against the sum of its captured lines."""
    entries = T.binlog_entries(spark, data_dir)
    return S.order_line_reconcile(C.decode_lines(entries, LINE_COLUMNS), C.decode_orders(entries, ORDER_COLUMNS))


def sku_topk_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten products per day by units."""
    return S.sku_topk_daily(_rows(spark, data_dir))


def sku_heavy_hitters_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products above 1% of a day's units."""
    return S.sku_heavy_hitters(_rows(spark, data_dir))


def sku_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every two products of one order: how often, and how much more than by chance."""
    return B.bought_together(C.decode_lines(T.binlog_entries(spark, data_dir), ["sku_id"]))


def sku_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten products for each buyer that they have not bought yet, learned from what all buyers ordered."""
    entries = T.binlog_entries(spark, data_dir)
    return B.recommendations(S.sale_rows(C.decode_lines(entries, LINE_COLUMNS), C.decode_orders(entries, ORDER_COLUMNS)))
