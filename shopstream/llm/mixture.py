"""Mixing of sources to target weights down a tree of domains, languages and sources.

A budget of tokens goes from the root to the leaves by weight. A child that has less than its share gives
the rest to its siblings by their weights; only when all of a node's children are used up does the rest go to
the node's own siblings. Each leaf then fills its budget from shuffled epochs: whole ones first, then
the first documents of one more.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopstream.config import materialize

TREE = ("domain", "lang", "source")
STEPS = 4096
HELD_LEAVES = 100_000
#: Shares of the mix; what is not named has weight 1.
WEIGHTS = {"domain": {"web": 3.0, "reference": 1.0}, "lang": {"en": 3.0}, "source": {}}


def domain(source: str = "source") -> Column:
    """Domain of a source: every fourth numbered source is reference works, all others are web text."""
    number = F.coalesce(F.regexp_extract(source, r"(\d{1,9})$", 1).try_cast("int"), F.lit(1))
    return F.when(number % 4 == 0, "reference").otherwise("web")


def weight(level: str, weights: dict[str, float]) -> Column:
    if not weights:
        return F.lit(1.0)
    known = F.create_map(*(F.lit(x) for x in chain.from_iterable(weights.items())))
    return F.coalesce(F.try_element_at(known, F.col(level)), F.lit(1.0))


def shared_out(nodes: DataFrame, parents: list[str], level: str, weights: dict[str, float]) -> DataFrame:
    """Replaces ``budget``, which the parent has, by each child's part of it; ``room`` is what a child can take.

    Children fill up in the order of room by weight. The first that does not sets the tokens
    for each unit of weight, which hold for all after it.
    """
    nodes = nodes.withColumn("weight", weight(level, weights))
    group = Window.partitionBy(*parents) if parents else Window.partitionBy(F.lit(0))
    order = group.orderBy(F.coalesce(F.try_divide("room", "weight"), F.lit(float("inf"))), level)
    before = F.coalesce(F.sum("room").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    left = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    rated = nodes.withColumn("rate", F.coalesce(F.try_divide(F.col("budget") - before, left), F.lit(0.0)))
    short = F.when(F.col("room") > F.col("rate") * F.col("weight"), F.col("rate"))
    rated = rated.withColumn("rate", F.first(short, ignorenulls=True).over(
        order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
    part = F.coalesce(F.least(F.col("room").cast("double"), F.col("rate") * F.col("weight")), F.col("room").cast("double"))
    return rated.withColumn("budget", part).drop("weight", "rate")


def beside(rows: DataFrame, other: DataFrame, names: tuple[str, ...], *columns: str, how: str = "inner") -> DataFrame:
    """``rows`` with ``columns`` of the row of ``other`` that has the same ``names``, of which null is one."""
    other = other.select(*(F.col(x).alias(f"that_{x}") for x in names), *columns)
    same = [F.col(x).eqNullSafe(F.col(f"that_{x}")) for x in names]
    return rows.join(other, same, how).drop(*(f"that_{x}" for x in names))


def budgets(leaves: DataFrame, share: float, epochs: int, weights: dict[str, dict[str, float]]) -> DataFrame:
    """``leaves`` (the tree's columns and ``tokens``) with the ``budget`` of each: ``share`` of all tokens in sum,
    or less if ``epochs`` times the tokens are less."""
    rooms = leaves.withColumn("room", F.col("tokens") * epochs)
    total = leaves.agg(F.sum("tokens")).first()[0] or 0
    above = None
    for depth, level in enumerate(TREE):
        nodes = rooms.groupBy(*TREE[: depth + 1]).agg(F.sum("room").alias("room"))
        nodes = beside(nodes, above, TREE[:depth], "budget") if depth else nodes.withColumn("budget", F.lit(total * share))
        above = shared_out(nodes, list(TREE[:depth]), level, weights.get(level, {}))
    return beside(leaves, above, TREE, "budget")


def place(seed: int, epoch: Column) -> Column:
    """A document's place in a leaf's epoch, from 0 to below 2**62."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), epoch, "doc_id"), 2)


def mix(docs: DataFrame, share: float = 0.5, epochs: int = 4, weights: dict | None = None, seed: int = 0) -> DataFrame:
    """The rows of ``docs`` that the mix takes, with ``copies``: the number of epochs that each is in.

    ``docs`` needs ``doc_id``, ``text`` and the tree's columns (:data:`TREE`). Tokens are words between white
    space. The mix has ``share`` times the tokens of ``docs``. A leaf's last epoch ends before the document that
    would go over its budget. Null is a name like any other in the tree; null texts have no tokens and are taken
    with what stands before them. Rows with equal ids share their place. An own column ``copies`` is replaced.
    """
    docs = docs.drop("copies")
    counted, _ = materialize(docs.select("doc_id", *TREE, F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0)).cast("long").alias("n")), "mixture")
    leaves = counted.groupBy(*TREE).agg(F.sum("n").alias("tokens"))
    planned, _ = materialize(budgets(leaves, share, epochs, weights or WEIGHTS), "mixture")
    planned = planned.withColumn("whole", F.coalesce(F.floor(F.try_divide(F.col("budget") + 1e-6, F.col("tokens"))), F.lit(0)))
    planned = planned.withColumn("rest", F.col("budget") - F.col("whole") * F.col("tokens"))
    held = planned.count() <= HELD_LEAVES

    def sent(table: DataFrame) -> DataFrame:
        """A table with a row for each leaf, broadcast if there are few."""
        return F.broadcast(table) if held else table


    # The last epoch's end: totals of equal steps of places show in which step it lies, and only that one is put in order.
    placed = beside(counted, sent(planned), TREE, "whole", "rest").withColumn("place", place(seed, F.col("whole")))
    placed = placed.withColumn("step", F.floor(F.col("place") / (2 ** 62 // STEPS)).cast("int"))
    steps = placed.groupBy(*TREE, "step").agg(F.sum("n").alias("n"), F.first("rest").alias("rest"))
    upto = F.sum("n").over(Window.partitionBy(*TREE).orderBy("step"))
    last = steps.withColumn("upto", upto).where("upto > rest").groupBy(*TREE).agg(
        F.min_by(F.struct("step", (F.col("upto") - F.col("n")).alias("before")), "step").alias("last"))
    last = sent(last.select(*TREE, "last.*").withColumnRenamed("step", "last_step"))
    inside = beside(placed, last, TREE, "last_step", "before").where("step = last_step")
    running = F.col("before") + F.sum("n").over(Window.partitionBy(*TREE).orderBy("place", "doc_id"))
    ends = inside.withColumn("running", running).where("running > rest").groupBy(*TREE).agg(F.min("place").alias("end"))
    plan = beside(planned, ends, TREE, "end", how="left").select(
        *TREE, F.col("whole").alias("plan_whole"), F.coalesce("end", F.lit(2 ** 62)).alias("plan_end"))
    plan, _ = materialize(plan, "mixture")
    taken = beside(docs, sent(plan), TREE, "plan_whole", "plan_end")
    copies = F.col("plan_whole") + (place(seed, F.col("plan_whole")) < F.col("plan_end")).cast("long")
    return taken.withColumn("copies", copies).where("copies > 0").drop("plan_whole", "plan_end")


def document_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """A mix of ``documents`` with half of their tokens, each in at most four epochs."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").withColumn("domain", domain())
    return mix(docs).select("doc_id", *TREE, "copies")
