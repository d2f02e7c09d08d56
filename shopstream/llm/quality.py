"""Selection of documents like a target set, by importance resampling over hashed n-grams.

Two generative models give the share of documents that have an n-gram: one over documents known to
be good (the target), one over all (the raw text). A document's importance weight is the product of
the ratios of its n-grams. Only n-grams that are clearly rarer in the target count, so that
long documents don't gain or lose by ordinary words. Buckets of hashes only tell where to look for them: they
are then counted one by one by their whole hashes, so that no other n-gram stands in for them. Long
documents meet any n-gram more often, in both models, so it says less about them. Gumbel noise on the log-weights then draws the
sample without replacement: the ``k`` documents with the highest sums are kept, where ``k`` is the
number of documents that have no evidence against them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.config import materialize
from shopstream.llm.wordhash import byte_table, hash_words, mix, slices

BITS = 18
BUCKETS = 1 << (BITS + 1)
#: Documents that each n-gram is taken to have been seen in besides, at the same rate in both models.
PRIOR = 1
#: N-grams with a log-ratio above the first don't count, and a document needs a sum below the second to be doubted. In a small
#: corpus ordinary words may look suspect by chance, but hardly two of them in one document.
SUSPECT, CLEAR = -1.6, -3.0
#: Log-weights are divided by this before the noise is added; at 0 the noise would have no part.
TEMPERATURE = 0.1
TARGET_SAMPLE = 200_000


def tables() -> tuple[np.ndarray, np.ndarray]:
    """Byte tables for words (letters, digits and all beyond ASCII) and for runs of other signs."""
    signs = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])
    words, marks = byte_table(lower=True), byte_table(lower=True, seed=1)
    words[signs], marks[~signs] = 0, 0
    return words, marks


def ngrams(column: pa.Array, byte_tables: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """``(row, key)`` of each row's n-grams, perhaps repeated: words, sign runs, and "a word twice running"."""
    rows, keys = [], []
    for half, table in enumerate(byte_tables):
        hashes, ends = hash_words(column, table)
        row = np.repeat(np.arange(len(column)), np.diff(ends))
        rows.append(row)
        keys.append(hashes & ~np.uint64(1) | np.uint64(half))
        if half == 0:
            twice = np.unique(row[1:][(hashes[1:] == hashes[:-1]) & (row[1:] == row[:-1])])
            rows.append(twice)
            keys.append(np.ones(len(twice), np.uint64))
    return np.concatenate(rows), np.concatenate(keys)


def buckets(keys: np.ndarray) -> np.ndarray:
    return (keys >> np.uint64(64 - BITS) | (keys & np.uint64(1)) << np.uint64(BITS)).astype(np.int64)


def features(row: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(row, bucket)`` of each row's distinct buckets."""
    found = np.unique(row << 32 | buckets(keys))
    return found >> 32, found & (BUCKETS - 1)


def distinct(row: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((keys, row))
    row, keys = row[order], keys[order]
    first = np.ones(len(row), bool)
    first[1:] = (row[1:] != row[:-1]) | (keys[1:] != keys[:-1])
    return row[first], keys[first]


class Evidence:
    """N-grams that are clearly rarer in the target, by ``keys`` in ascending order, with their shares in both models."""

    def __init__(self, keys: np.ndarray, good: np.ndarray, raw: np.ndarray, usual: float) -> None:
        order = np.argsort(keys)
        self.keys, self.usual = keys[order], usual
        self.rates = [-np.log1p(-np.minimum(x[order], 1 - 1e-9)) for x in (good, raw)]

    def weights(self, row: np.ndarray, keys: np.ndarray, count: int) -> np.ndarray:
        """Log-weight of each of ``count`` rows. A text of ``m`` times the usual number of n-grams has one
        with the chance that one of ``m`` usual texts has it."""
        if not len(self.keys):
            return np.zeros(count)
        place = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        hit = self.keys[place] == keys
        doubted = np.zeros(count, bool)
        doubted[row[hit]] = True
        long = doubted[row]
        sizes = np.bincount(features(row[long], keys[long])[0], minlength=count)
        found, key = distinct(row[hit], keys[hit])
        place, times = np.searchsorted(self.keys, key), np.maximum(1, sizes[found] / self.usual)
        good, raw = (np.log(-np.expm1(-rate[place] * times)) for rate in self.rates)
        return np.bincount(found, good - raw, count)


NOTHING = Evidence(np.empty(0, np.uint64), np.empty(0), np.empty(0), 1)


def evidence(docs: DataFrame, target: set) -> Evidence:
    """The n-grams whose log-ratio of the target's model to the raw one is clear."""
    spark, byte_tables = docs.sparkSession, tables()
    wanted = spark.sparkContext.broadcast(np.array(sorted(target), np.int64))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw, good = np.zeros((2, BUCKETS), np.int64)
        numbers = np.zeros(2, np.int64)
        for batch in (piece for whole in batches for piece in slices(whole, "text")):
            row, bucket = features(*ngrams(batch.column("text"), byte_tables))
            inside = np.isin(batch.column("doc_id").fill_null(-1).to_numpy(), wanted.value)
            raw += np.bincount(bucket, minlength=BUCKETS)
            good += np.bincount(bucket[inside[row]], minlength=BUCKETS)
            numbers += len(inside), inside.sum()
        parts = [*np.split(np.stack([raw, good], 1).astype(np.uint32), 64), numbers.astype(np.uint32)]
        yield pa.record_batch({"part": pa.array(range(65), pa.int32()), "counts": pa.array([x.tobytes() for x in parts], pa.binary())})

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x, np.uint32).astype(np.int64) for x in table["counts"].to_pylist())
        return pa.table({"part": table["part"][:1], "counts": pa.array([total.tobytes()], pa.binary())})

    summed = docs.mapInArrow(count, "part int, counts binary").groupBy("part").applyInArrow(add, "part int, counts binary").collect()
    if not summed:
        return NOTHING
    parts = [np.frombuffer(row.counts, np.int64) for row in sorted(summed, key=lambda row: row.part)]
    raw, good = np.concatenate(parts[:-1]).reshape(-1, 2).T
    number, known = (max(1, int(x)) for x in parts[-1])
    share = known / number
    flagged = spark.sparkContext.broadcast(np.log((good + PRIOR) / (raw * share + PRIOR)) < SUSPECT)

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (piece for whole in batches for piece in slices(whole, "text")):
            row, keys = ngrams(batch.column("text"), byte_tables)
            hit = flagged.value[buckets(keys)]
            row, keys = distinct(row[hit], keys[hit])
            inside = np.isin(batch.column("doc_id").fill_null(-1).to_numpy(), wanted.value)
            names, place = np.unique(keys, return_inverse=True)
            yield pa.record_batch({"key": pa.array(names.view(np.int64)), "raw": pa.array(np.bincount(place, minlength=len(names))),
                                   "good": pa.array(np.bincount(place[inside[row]], minlength=len(names)))})

    found = []
    if flagged.value.any():
        counts = docs.mapInArrow(confirm, "key long, raw long, good long").groupBy("key").agg(F.sum("raw").alias("raw"), F.sum("good").alias("good"))
        found = counts.where(F.log((F.col("good") + PRIOR) / (F.col("raw") * share + PRIOR)) < SUSPECT).collect()
    keys, raw_found, good_found = (np.array([row[i] for row in found], np.int64) for i in range(3))
    return Evidence(keys.view(np.uint64), (good_found + PRIOR) / (known + PRIOR), (raw_found * share + PRIOR) / (known + PRIOR), max(1, raw.sum() / number))


def kth_largest(values: DataFrame, column: str, k: int) -> float:
    """The k-th largest of a column of finite doubles, by counts in ever narrower ranges."""
    low, high = values.agg(F.min(column), F.max(column)).first()
    while low < high:
        width = (high - low) / 4096
        if low + width == low:
            break
        place = F.least(F.lit(4095), F.floor((F.col(column) - low) / width))
        inside = values.where(F.col(column).between(low, high))
        bins = sorted(inside.groupBy(place.alias("bin")).agg(F.count("*").alias("n"), F.min(column).alias("low"), F.max(column).alias("high")).collect(), reverse=True)
        for row in bins:
            if k <= row.n:
                low, high = row.low, row.high
                break
            k -= row.n
    return low


def resample(docs: DataFrame, labels: DataFrame, seed: int = 0, sample: int = TARGET_SAMPLE) -> DataFrame:
    """The rows of ``docs`` that are kept, with ``log_weight`` and ``draw`` (with the noise).

    The target is what ``labels`` calls good (``quality`` 1, ``toxic`` 0; if an id has several
    rows, all of them), at most ``sample`` documents, drawn by a hash of their id. All documents
    count for the raw model. Without any good document all are kept. Null and empty texts have
    weight 1 and are kept. Rows with equal ids and texts share their fate. Columns of ``docs``
    named like the two added ones are replaced.
    """
    docs = docs.drop("log_weight", "draw")
    good = (labels.groupBy("doc_id").agg(F.min("quality").alias("quality"), F.max("toxic").alias("toxic"))
            .where("quality = 1 and toxic = 0 and doc_id is not null"))
    target = {row.doc_id for row in good.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample).collect()}
    found = evidence(docs.select("doc_id", "text"), target) if target else NOTHING
    found, byte_tables = docs.sparkSession.sparkContext.broadcast(found), tables()

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (piece for whole in batches for piece in slices(whole, "text")):
            weight = found.value.weights(*ngrams(batch.column("text"), byte_tables), batch.num_rows)
            ids = batch.column("doc_id").fill_null(-1).to_numpy().astype(np.uint64)
            chance = ((mix(ids ^ mix(np.array([seed]))) >> np.uint64(11)).astype(np.float64) + 0.5) / 2 ** 53
            draw = weight / TEMPERATURE - np.log(-np.log(chance))
            yield batch.append_column("log_weight", pa.array(weight)).append_column("draw", pa.array(draw))

    def weighed(frame: DataFrame) -> DataFrame:
        fields = ", ".join(f"`{name}` {kind}" for name, kind in frame.dtypes)
        return frame.mapInArrow(weigh, f"{fields}, log_weight double, draw double")

    draws, _ = materialize(weighed(docs.select("doc_id", "text")).select("log_weight", "draw"), "quality")
    k = draws.where(F.col("log_weight") > CLEAR).count()
    return weighed(docs).where(F.col("draw") >= kth_largest(draws, "draw", k) if k else F.lit(False))


def good_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents of ``documents`` that are kept as good text, by the table ``labels``."""
    docs, labels = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "labels"))
    return resample(docs.select("doc_id", "text"), labels).drop("text")
