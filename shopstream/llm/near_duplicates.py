"""Exact similarity join of documents by the Jaccard distance of their word shingles.

Jaccard distance is a metric, so regions around pivots and windows from the triangle inequality
find all links without comparing all pairs. Over whole corpora nearly every pair is at distance 1,
also from any document taken as a pivot, so the first level takes single shingles as pivots:

1. A document that can have a link shares at least ``similarity`` of its shingles with another one.
   Totals over the corpus give each document its shared shingles; most documents end here.
2. Documents with equal shingle sets are one point from here on.
3. With the rarest shingles first, two linked documents share one of the first
   ``(1 - similarity) * n + 1``. Each of these is a pivot, and the document lies in its region
   (the window of the triangle inequality around the document's nearest pivot). Regions that
   share a document form a family, and no link leaves a family.
4. A large family is split by documents as pivots, from among those most like a sample of the family. A document
   goes to the region of its nearest pivot and to those before it that its distance window reaches; those
   far from all pivots form a region of their own. All within the distance of a pivot are one class
   with it, so a region without others is done. Regions are split again until they are small. What
   pivots can't part, such as documents that only quote the same passages, gets a region for each of its single shingles
   from step 3 instead, but only one for shingles that the same documents have. Should such a shingle be in more documents than a
   region may have, these are compared in pairs of blocks, without pairs known to be of one class.
5. In a small region, documents are compared with all others until all that have not been are of one class.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopstream.config import materialize
from shopstream.llm.components import components
from shopstream.llm.keytotals import key_totals, small
from shopstream.llm.wordhash import byte_table, hash_windows, hash_words, mix

SHINGLE_WORDS = 5
PERCENT = 75
BLOCK = 4096
PIVOTS = 8
SAMPLE = 32
#: Room for rounding in windows of distances.
SLACK = 1e-9
SET = ["region", "members", "doc_id", "n_shingles", "shared"]
SET_TYPES = "region string, members long, doc_id long, n_shingles long, shared binary"
PROFILE = "doc_id long, n_shingles long, print_a long, print_b long, prefix int, shared binary"


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Distinct hashes of a document's shingles; a shorter document is one shingle."""
    return np.unique(hash_windows(words, min(size, max(1, len(words)))))


def profiles(docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """Per document: the size and fingerprint of its shingle set and, if it can have a link, its
    shingles that other documents have too, rarest first. ``prefix`` is the number of those
    that are pivots: of ``(100 - percent)`` percent and one, the shingles of its own come first."""
    table = byte_table(lower=True)

    def describe(batch: pa.RecordBatch) -> tuple:
        words, ends = hash_words(batch.column("text"), table)
        sets = [shingles(words[a:b], size) for a, b in zip(ends[:-1], ends[1:], strict=True)]
        sizes = np.array([len(x) for x in sets])
        keys = np.concatenate(sets)
        prints = [np.array([f(x).sum(dtype=np.uint64) for x in sets]).view(np.int64) for f in (np.array, mix)]
        return keys, np.ones(len(keys)), [small(np.repeat(np.arange(len(sets)), sizes))], (
            batch.column("doc_id").to_numpy(zero_copy_only=False), sizes, prints)

    def conclude(own: tuple, columns: list, totals: np.ndarray, keys: np.ndarray, _: None) -> pa.RecordBatch:
        ids, sizes, prints = own
        which = np.flatnonzero(totals > 1)
        doc = columns[0][which]
        shared = np.bincount(doc, minlength=len(ids))
        able = (shared * 100 >= percent * sizes) & (sizes > 0)
        which, doc = which[able[doc]], doc[able[doc]]
        order = np.lexsort((keys[which], totals[which], doc))
        ends = np.searchsorted(doc[order], np.arange(len(ids) + 1))
        keys = keys[which][order]
        prefix = np.maximum(0, sizes * (100 - percent) // 100 + 1 - (sizes - shared))
        return pa.record_batch({
            "doc_id": pa.array(ids, pa.int64()), "n_shingles": pa.array(sizes, pa.int64()),
            "print_a": pa.array(prints[0]), "print_b": pa.array(prints[1]), "prefix": pa.array(prefix, pa.int32()),
            "shared": pa.array([keys[a:b].tobytes() if ok else None for a, b, ok in zip(ends[:-1], ends[1:], able, strict=True)], pa.binary())})

    return key_totals(docs.select("doc_id", "text"), "text", describe, conclude, PROFILE, give_keys=True)


class Region:
    """The documents of a region, with the places of their shingles side by side."""

    def __init__(self, sizes: np.ndarray, shared: list[bytes], percent: int) -> None:
        sets = [np.frombuffer(x, np.uint64) for x in shared]
        self.codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
        self.ends = np.cumsum([0, *map(len, sets)])
        self.sizes, self.percent = sizes, percent
        self.mark = np.zeros(self.codes.max(initial=0) + 1, np.int64)

    def common(self, one: int) -> np.ndarray:
        """Number of shingles that each document has in common with document ``one``."""
        own = self.codes[self.ends[one]: self.ends[one + 1]]
        self.mark[own] = 1
        found = np.r_[0, np.cumsum(self.mark[self.codes])][self.ends]
        self.mark[own] = 0
        return np.diff(found)

    def links(self, one: int) -> np.ndarray:
        """Whether each document links with document ``one`` or is it."""
        both = self.common(one)
        both[one] = self.sizes[one]
        return 100 * both >= self.percent * (self.sizes + self.sizes[one] - both)


def classes(region: Region, inside: np.ndarray) -> np.ndarray:
    """For each document of a region, the first one that links reach from it. Those ``inside`` are known to be of one class."""
    count = len(region.sizes)
    label, open_ = np.arange(count), np.ones(count, bool)
    label[inside] = inside.argmax()
    while open_.any():
        # Documents not yet compared with all others matter only while they are of several classes.
        waiting = np.flatnonzero(open_)
        names, numbers = np.unique(label[waiting], return_counts=True)
        if len(names) == 1:
            break
        one = waiting[label[waiting] != names[numbers.argmax()]][0] if numbers.max() > 1 else waiting[0]
        reached = np.unique(label[region.links(one)])
        label[np.isin(label, reached)] = reached[0]
        open_[one] = False
    return label


def region_links(regions: DataFrame, percent: int) -> DataFrame:
    """Links ``(node, other)`` that join the classes of each ``region``."""
    def join(table: pa.Table) -> pa.Table:
        ids = table["doc_id"].to_numpy()
        order = np.argsort(ids)
        shared = table["shared"].to_pylist()
        inside = table["inside"].to_numpy()[order]
        label = classes(Region(table["n_shingles"].to_numpy()[order], [shared[i] for i in order], percent), inside)
        return pa.table({"node": pa.array(ids[order], pa.int64()), "other": pa.array(ids[order][label], pa.int64())})

    return regions.groupBy("region").applyInArrow(join, "node long, other long")


def beside_pivots(regions: DataFrame, pivots: DataFrame, percent: int, block: int, function: Callable, schema: str) -> DataFrame:
    """Rows that ``function(docs, pivots, common, union)`` makes of parts of each region, of about ``block`` documents.

    ``common`` and ``union`` are the sizes of each document's intersection and union with each of the region's pivots.
    """
    number = F.ceil(F.col("members") / block).cast("int")
    dealt = regions.select(*SET, F.lit(-1).alias("rank"), F.pmod(F.xxhash64("doc_id"), number).cast("int").alias("part"))
    copied = pivots.select(*SET, F.col("rank").cast("int"), F.explode(F.sequence(F.lit(0), number - 1)).alias("part"))

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("rank")
        ids, sizes, count = table["doc_id"].to_numpy(), table["n_shingles"].to_numpy(), int((table["rank"].to_numpy() < 0).sum())
        region = Region(sizes, table["shared"].to_pylist(), percent)
        common = np.stack([np.where(ids == ids[i], sizes, region.common(i))[:count] for i in range(count, len(ids))], 1)
        return function(table.slice(0, count), table.slice(count), common, sizes[:count, None] + sizes[None, count:] - common)

    return dealt.union(copied).groupBy("region", "part").applyInArrow(compare, schema)


def central(regions: DataFrame, percent: int, block: int) -> DataFrame:
    """Up to ``PIVOTS`` documents of each region, by ``rank``: those most like a sample of the region, each from
    the surroundings of another document of the sample."""
    hashed = F.xxhash64("doc_id")
    sample = (regions.groupBy("region", F.pmod(hashed, F.lit(SAMPLE)).alias("rank"))
              .agg(F.min(F.struct(hashed.alias("place"), *SET[1:])).alias("one")).select("region", *[f"one.{x}" for x in SET[1:]], "rank"))

    def best(docs: pa.Table, _: pa.Table, common: np.ndarray, union: np.ndarray) -> pa.Table:
        like = common / union
        around, score = like[:, :PIVOTS].argmax(1), like.sum(1)
        order = np.lexsort((score, around))
        last = order[np.append(np.diff(around[order]) > 0, True)[:len(order)]]
        return docs.select(SET).take(last).append_column("around", pa.array(around[last], pa.int32())).append_column("score", pa.array(score[last]))

    found = beside_pivots(regions, sample, percent, block, best, f"{SET_TYPES}, around int, score double")
    found = found.groupBy("region", "around").agg(F.max(F.struct("score", *SET[1:])).alias("one")).select("region", "one.*")
    ranked = F.row_number().over(Window.partitionBy("region").orderBy(F.desc("score"), "doc_id"))
    return found.select(*SET, ranked.alias("rank"))


def placed(regions: DataFrame, percent: int, block: int) -> DataFrame:
    """A row for each document and region of a pivot (``child``) that its distance window reaches.

    One row of each document is its ``home`` and has the pivots that it links with (``near``). ``inside`` and
    ``distance`` tell of the child's pivot, ``inside_first`` and ``distance_first`` of the region's first one.

    If x and y link, x is at home with pivot p and y with a later one q, then by the triangle inequality y is at most
    one link's distance farther from p than x, and at most two farther from p than from q.
    """
    reach = 1 - percent / 100

    def place(docs: pa.Table, pivots: pa.Table, common: np.ndarray, union: np.ndarray) -> pa.Table:
        distance, links = 1 - common / union, 100 * common >= percent * union
        count = distance.shape[1]
        least = distance.min(1)
        home = np.where(least <= 2 * reach + SLACK, distance.argmin(1), count)[:, None]
        window = distance <= np.minimum(3 * reach, least + 2 * reach)[:, None] + SLACK
        places = np.arange(count + 1)
        row, child = np.nonzero((np.pad(window, ((0, 0), (0, 1))) & (places < home)) | (places == home))
        at_home = child == home[row, 0]
        names = pivots["doc_id"].to_numpy()
        near = [names[x].tolist() if own else [] for x, own in zip(links[row], at_home, strict=True)]
        values = {"child": child.astype(np.int32), "home": at_home, "inside": np.pad(links, ((0, 0), (0, 1)))[row, child],
                  "distance": np.pad(distance, ((0, 0), (0, 1)))[row, child], "inside_first": links[row, 0], "distance_first": distance[row, 0]}
        out = docs.select(SET).take(row).append_column("near", pa.array(near, pa.list_(pa.int64())))
        for name, value in values.items():
            out = out.append_column(name, pa.array(value))
        return out

    return beside_pivots(regions, central(regions, percent, block), percent, block, place, f"{SET_TYPES}, near array<long>, child int, "
                         "home boolean, inside boolean, distance double, inside_first boolean, distance_first double")


def paired(regions: DataFrame, block: int) -> DataFrame:
    """Regions of two blocks, so that each document meets all others, except pairs that are both ``inside``."""
    half, hashed = max(1, block // 2), F.xxhash64("doc_id")
    outer, inner = (F.ceil(F.expr(x) / half).cast("int") for x in ("others", "members - others"))
    own = F.when(F.col("inside"), outer + F.pmod(hashed, F.greatest(inner, F.lit(1)))).otherwise(F.pmod(hashed, outer)).cast("int")
    met = F.sequence(F.lit(0), F.when(F.col("inside"), outer).otherwise(outer + inner) - 1)
    both = regions.withColumn("own", own).withColumn("met", F.explode(met)).where((F.col("own") != F.col("met")) | (outer + inner == 1))
    name = F.concat_ws("-", "region", F.least("own", "met"), F.greatest("own", "met"))
    return both.withColumn("region", name)


def by_shingle(regions: DataFrame) -> DataFrame:
    """A region for each shingle that may show a link (see :func:`first_keys`), of the documents of a region that have it.

    Shingles of the same documents share a region, which keeps a quoted passage from making one for each of its words.
    """
    extra = F.floor(F.octet_length("shared") / 8) - F.col("n_shingles")
    prefix = F.greatest(F.lit(0), F.col("unlike") + 1 + extra).cast("int").alias("prefix")
    named = regions.select(F.struct("region", "doc_id", "inside").alias("point"), prefix, "shared")
    keys = named.mapInArrow(first_keys, "point struct<region: string, doc_id: long, inside: boolean>, key long").select("point.*", "key")
    same = (keys.groupBy("region", "key").agg(F.count("*").alias("members"), F.count_if(~F.col("inside")).alias("others"),
                                              F.bit_xor(F.xxhash64("doc_id")).alias("print_a"), F.sum(F.xxhash64("doc_id") % 2**40).alias("print_b"))
            .where("members > 1 and others > 0").groupBy("region", "members", "others", "print_a", "print_b").agg(F.min("key").alias("key")))
    placed = keys.join(same.select("region", "key", "members", "others"), ["region", "key"]).drop("inside")
    return (regions.select("region", "doc_id", "n_shingles", "shared", "inside").join(placed, ["region", "doc_id"])
            .withColumn("region", F.concat_ws("~", "region", "key")).drop("key"))


def bounded(families: DataFrame, percent: int, block: int) -> tuple[DataFrame, DataFrame]:
    """Regions of about ``block`` documents at most that hold all pairs which may link, and the links already found.

    A region that pivots don't part, as one of them keeps over half of it or its documents lie in many, is parted by single shingles.
    """
    columns = ["region", "doc_id", "n_shingles", "shared", "inside"]
    current = families.select(F.col("family").cast("string").alias("region"), *columns[1:4], F.lit(False).alias("inside"),
                              F.lit(1.0).alias("distance"), F.lit(False).alias("whole"))
    regions, links = current.select(columns).limit(0), current.select(F.col("doc_id").alias("node"), F.col("doc_id").alias("other")).limit(0)
    while True:
        outside = F.when(~F.col("inside"), F.col("distance"))
        sizes = current.groupBy("region").agg(F.count("*").alias("members"), F.count(outside).alias("others"),
                                              F.min(outside).alias("gap"), F.first("whole").alias("whole"))
        sizes, _ = materialize(sizes.where(F.col("members") > block), "near-duplicates")
        sized = current.drop("whole").join(sizes, "region", "left")
        # those inside matter only within a link's distance of the nearest one outside
        open_ = sized.where(~F.col("inside") | (F.col("distance") + 1 - percent / 100 + SLACK >= F.col("gap"))).where("others > 0")
        alike = by_shingle(open_.where("whole").withColumn("unlike", F.floor(F.col("n_shingles") * (100 - percent) / 100)))
        regions = (regions.union(sized.where("members is null").select(columns)).union(alike.where(F.col("members") <= block).select(columns))
                   .union(paired(alike.where(F.col("members") > block), block).select(columns)))
        if sizes.where("others > 0 and not whole").isEmpty():
            return regions, links
        split, _ = materialize(placed(open_.where("not whole"), percent, block), "near-duplicates")
        links = links.union(split.where("home").select(F.col("doc_id").alias("node"), F.explode("near").alias("other")))
        children = split.groupBy("region", "child").agg(F.count("*").alias("n"), F.first("members").alias("before"))
        stuck = F.sum("n").over(Window.partitionBy("region")) > 2 * F.col("before")
        children = children.select("region", "child", stuck.alias("stuck"), (F.col("n") * 2 > F.col("before")).alias("most"))
        split = split.join(children, ["region", "child"]).where("home or not stuck")
        current = split.select(
            F.when(F.col("stuck"), F.col("region")).otherwise(F.concat_ws(".", "region", "child")).alias("region"), *columns[1:4],
            *[F.when(F.col("stuck"), F.col(f"{x}_first")).otherwise(F.col(x)).alias(x) for x in ("inside", "distance")],
            F.expr("stuck or most").alias("whole"))


def near_duplicates(docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = PERCENT, block: int = BLOCK) -> DataFrame:
    """``(doc_id, n_shingles, component_id)``: each document's class of near copies.

    Words are what white space separates, with A-Z lower-cased. A document's set has its distinct
    runs of ``size`` words; a shorter document is one run. Two documents link when their sets have at
    least ``percent`` percent of their union in common, and a class is what links reach. It is named
    by its least ``doc_id``. Documents without words, or with null text, link with nothing. Rows with
    the same ``doc_id`` count as documents of their own, in the class of that id; null ids take no part.
    """
    base, _ = materialize(profiles(docs.where("doc_id is not null"), size, percent), "near-duplicates")
    able = base.where("shared is not null")
    prints = ["n_shingles", "print_a", "print_b"]
    points = able.groupBy(*prints).agg(F.min("doc_id").alias("point"), F.min_by(F.struct("prefix", "shared"), "doc_id").alias("set"))
    points, _ = materialize(points.select("point", *prints, "set.*"), "near-duplicates")
    pivots = points.where("prefix > 0").select("point", "prefix", "shared").mapInArrow(first_keys, "point long, key long")
    least = pivots.groupBy("key").agg(F.min("point").alias("other"), F.count("*").alias("n")).where("n > 1").drop("n")
    families = components(pivots.join(least, "key").select(F.col("point").alias("node"), "other"), "near-duplicates")
    both = families.union(families.select(F.col("component").alias("node"), "component").distinct())
    members = points.join(both, points.point == both.node).select(
        F.col("component").alias("family"), F.col("point").alias("doc_id"), "n_shingles", "shared")
    copies = able.join(points.select("point", *prints), prints).select(F.col("doc_id").alias("node"), F.col("point").alias("other"))
    regions, known = bounded(members, percent, block)
    links = region_links(regions, percent).union(known).union(copies)
    found = components(links, "near-duplicates")
    return (base.select("doc_id", "n_shingles").join(found, base.doc_id == found.node, "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))


def first_keys(batches):
    """Rows ``(point, key)`` of each document's pivots."""
    for batch in batches:
        prefix = batch.column("prefix").to_pylist()
        keys = [np.frombuffer(x, np.int64)[:n] for x, n in zip(batch.column("shared").to_pylist(), prefix, strict=True)]
        points = batch.column("point").take(pa.array(np.repeat(np.arange(batch.num_rows), [len(x) for x in keys]), pa.int64()))
        yield pa.record_batch({"point": points, "key": pa.array(np.concatenate(keys or [np.empty(0, np.int64)]), pa.int64())})


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of near copies in the table ``documents``."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
