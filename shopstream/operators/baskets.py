"""Products bought together, and recommendations learned from them.

A basket is an order, or everything one buyer ever bought. A basket of n products has n * (n - 1) / 2 pairs, so a
very large one is cut: its products are dealt into parts of ``PART`` products, and each part meets the whole
basket in a task of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstream.config import materialize

PART = 256
#: Rows that a task may make of its buyers' products and their neighbours.
TASK_ROWS = 1_000_000
#: Neighbours up to this number are sent to every task.
SMALL = 2_000_000


def item_pairs(baskets: DataFrame, part: int = PART) -> DataFrame:
    """``(item_a, item_b, together)``: baskets with both items, for pairs with item_a < item_b that some basket has.

    ``baskets`` has distinct rows of ``basket`` and ``item`` (text).
    """
    sizes = baskets.groupBy("basket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    parts = F.ceil(F.col("size") / part).cast("int")
    sized = baskets.join(sizes, "basket").withColumn("parts", parts)
    left = sized.select("basket", F.pmod(F.xxhash64("item"), "parts").cast("int").alias("part"), F.col("item").alias("item_a"))
    right = sized.select("basket", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.col("item").alias("item_b"))
    return (left.join(right, ["basket", "part"]).where("item_a < item_b")
            .groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("together")))


def order_baskets(lines: DataFrame) -> DataFrame:
    """Distinct products of each order; lines without a product are left out."""
    return lines.where(F.length("sku_id") > 0).select(F.col("order_id").alias("basket"), F.col("sku_id").alias("item")).distinct()


def bought_together(lines: DataFrame) -> DataFrame:
    """(sku_a, sku_b, orders, orders_a, orders_b, lift) for every two products of one order.

    ``lift`` is how many times more often they meet than if products were bought independently.
    """
    baskets, _ = materialize(order_baskets(lines), "order-baskets")
    single = baskets.groupBy("item").agg(F.count(F.lit(1)).alias("orders"))
    total = baskets.agg(F.count_distinct("basket")).scalar()
    a = single.select(F.col("item").alias("item_a"), F.col("orders").alias("orders_a"))
    b = single.select(F.col("item").alias("item_b"), F.col("orders").alias("orders_b"))
    lift = F.col("together").cast("double") * total / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return (item_pairs(baskets).join(a, "item_a").join(b, "item_b")
            .select(F.col("item_a").alias("sku_a"), F.col("item_b").alias("sku_b"), F.col("together").alias("orders"), "orders_a", "orders_b", lift.alias("lift")))


def recommendations(purchases: DataFrame, count: int = 10, prior: float = 20.0, neighbours: int = 200) -> DataFrame:
    """(user_id, rank, sku_id, score): for each buyer the ``count`` products most likely to be bought next, of those not bought yet.

    ``purchases`` has ``user_id`` and ``sku_id``; rows without either are left out. For a product i that someone has, the chance
    of product j is the share of i's buyers who have j, drawn towards j's share of all buyers as if ``prior`` more buyers
    of i had behaved like everybody. ``score`` is the mean over the buyer's products, so where tastes don't show, the
    best-sellers win. The ``neighbours`` strongest products count for each i. Ties go to the lesser id.
    """
    owned = purchases.where("length(user_id) > 0 and length(sku_id) > 0").select(F.col("user_id").alias("basket"), F.col("sku_id").alias("item")).distinct()
    owned, _ = materialize(owned, "buyer-baskets")
    bought, products = owned.agg(F.count(F.lit(1)), F.count_distinct("item")).first()
    buyers = owned.agg(F.count_distinct("basket")).scalar()
    items = owned.groupBy("item").agg(F.count(F.lit(1)).alias("owners")).withColumn("share", F.col("owners") / buyers)
    pairs = item_pairs(owned)
    both = pairs.unionByName(pairs.select(F.col("item_b").alias("item_a"), F.col("item_a").alias("item_b"), "together"))
    strongest = Window.partitionBy("item").orderBy(F.desc("together"), "other")
    near = (both.select(F.col("item_a").alias("item"), F.col("item_b").alias("other"), "together").withColumn("place", F.row_number().over(strongest))
            .where(F.col("place") <= neighbours).join(items.select("item", "owners"), "item")
            .select("item", "other", (F.col("together") / (F.col("owners") + prior)).alias("seen")))

    # what every product gets from its share of all buyers, by the buyer's own products
    profile = (owned.join(items.select("item", "owners"), "item").groupBy("basket")
               .agg(F.count(F.lit(1)).alias("size"), F.avg(F.lit(prior) / (F.col("owners") + prior)).alias("unseen"), F.collect_set("item").alias("owned")))
    # each product becomes up to ``neighbours`` rows, so buyers are dealt out by the rows to come, not by those there are
    most_near = min(neighbours, products)
    tasks = 1 + bought * most_near // TASK_ROWS
    spread = owned.repartition(tasks, "basket")
    if products * most_near <= SMALL:
        near = F.broadcast(near)
    met = spread.join(near, "item").groupBy("basket", F.col("other").alias("candidate")).agg(F.sum("seen").alias("seen"))
    # a buyer of n products can need the first n more of the best-sellers
    most = profile.agg(F.max("size")).first()[0] or 0
    ranked = F.sort_array(F.collect_list(F.struct(-F.col("owners"), "item")))
    best = items.orderBy(F.desc("owners"), "item").limit(count + most).agg(F.transform(ranked, lambda x: x["item"]))
    sellers = profile.withColumn("best", best.scalar()).select(
        "basket", F.explode(F.slice(F.array_except(F.slice("best", 1, F.col("size").cast("int") + count), "owned"), 1, count)).alias("candidate"),
        F.lit(0.0).alias("seen"))
    had = owned.select("basket", F.col("item").alias("candidate"), F.lit(None).cast("double").alias("seen"), F.lit(True).alias("had"))
    scored = (met.unionByName(sellers).withColumn("had", F.lit(False)).unionByName(had).repartition(tasks, "basket")
              .groupBy("basket", "candidate").agg(F.sum("seen").alias("seen"), F.max("had").alias("had")).where("not had")
              .join(profile.select("basket", "size", "unseen"), "basket").join(items.select(F.col("item").alias("candidate"), "share"), "candidate")
              .withColumn("score", F.col("seen") / F.col("size") + F.col("share") * F.col("unseen")))
    order = Window.partitionBy("basket").orderBy(F.desc("score"), "candidate")
    return (scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
            .select(F.col("basket").alias("user_id"), "rank", F.col("candidate").alias("sku_id"), "score"))
