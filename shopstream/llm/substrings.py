"""Removal of long passages that earlier documents have, found by difference-cover anchors.

A set of places modulo a period is a difference cover when any two places can be moved by the same
number, less than the period, so that both fall on the set. Hashes of word runs are taken at such
places only. Two documents that share a passage of ``size`` words then share a hashed run inside
it, an anchor, wherever the passage stands in each. Only windows around anchors that occur
more than once are then hashed in full and compared over the corpus.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm.keytotals import key_totals, small
from shopstream.llm.wordhash import byte_table, hash_windows, hash_words

WINDOW_WORDS = 50
#: Perfect difference sets: every difference modulo the period occurs once.
COVERS = {1: [0], 7: [1, 2, 4], 13: [0, 1, 3, 9], 31: [1, 5, 11, 24, 25, 27]}
PLACES = "doc_id long, stamp long, places binary"


def places_by_document(own: tuple, doc: np.ndarray, place: np.ndarray) -> pa.RecordBatch:
    """Rows of ``PLACES`` for the documents that have any."""
    ids, stamps = own
    order = np.lexsort((place, doc))
    names, first, counts = np.unique(doc[order], return_index=True, return_counts=True)
    place = place[order].astype(np.uint32)
    return pa.record_batch({"doc_id": pa.array(ids[names], pa.int64()), "stamp": pa.array(stamps[names], pa.int64()),
                            "places": pa.array([place[a:b].tobytes() for a, b in zip(first, first + counts, strict=True)], pa.binary())})


def anchors(docs: DataFrame, size: int) -> DataFrame:
    """Places of each document's anchors that occur more than once in the corpus."""
    period = max(p for p in COVERS if p < max(2, size * 2 // 3))
    run, table = size - period + 1, byte_table(lower=False)
    cover = np.isin(np.arange(period), COVERS[period])

    def describe(batch: pa.RecordBatch) -> tuple:
        words, ends = hash_words(batch.column("text"), table)
        doc = np.repeat(np.arange(batch.num_rows), np.diff(ends))
        place = np.arange(len(words)) - ends[doc]
        keep = np.flatnonzero(cover[place % period] & (place + run <= np.diff(ends)[doc]))
        keys = hash_windows(words, run)[keep]
        return keys, np.ones(len(keys)), [small(doc[keep]), small(place[keep])], tuple(
            batch.column(x).to_numpy(zero_copy_only=False) for x in ("doc_id", "stamp"))

    def conclude(own: tuple, columns: list, totals: np.ndarray, *_: None) -> pa.RecordBatch:
        again = totals > 1
        return places_by_document(own, columns[0][again], columns[1][again])

    return key_totals(docs, "text", describe, conclude, PLACES)


def repeats(docs: DataFrame, size: int) -> DataFrame:
    """First words of each document's windows that also start in a document with a smaller id.
    ``docs`` has each document's anchors as ``places``, or null."""
    period = max(p for p in COVERS if p < max(2, size * 2 // 3))
    back, table = period - 1, byte_table(lower=False)

    def describe(batch: pa.RecordBatch) -> tuple:
        batch = batch.filter(pa.compute.is_valid(batch.column("places")))
        words, ends = hash_words(batch.column("text"), table)
        found = [np.frombuffer(x, np.uint32).astype(np.int64) for x in batch.column("places").to_pylist()]
        doc = np.repeat(np.arange(len(found)), [len(x) for x in found])
        place = np.concatenate([np.empty(0, np.int64), *found])
        # a window around an anchor starts at most ``back`` words before it
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, ends[doc] + np.maximum(0, place - back), 1)
        np.add.at(change, ends[doc] + place + 1, -1)
        lengths = np.diff(ends)
        of = np.repeat(np.arange(len(found)), lengths)
        start = np.arange(len(words)) - ends[of]
        keep = np.flatnonzero((np.cumsum(change[:-1]) > 0) & (start + size <= lengths[of]))
        ids, stamps = (batch.column(x).to_numpy(zero_copy_only=False) for x in ("doc_id", "stamp"))
        return hash_windows(words, size)[keep], ids[of[keep]], [small(of[keep]), small(start[keep])], (ids, stamps)

    def conclude(own: tuple, columns: list, totals: np.ndarray, *_: None) -> pa.RecordBatch:
        later = totals < own[0][columns[0]]
        return places_by_document(own, columns[0][later], columns[1][later])

    return key_totals(docs, "text", describe, conclude, PLACES, how="min", key_bytes=8)


def remove_substrings(docs: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """``(doc_id, text, n_words, n_removed)``: documents without the passages earlier ones have.

    A window is ``size`` consecutive words (separated by white space) of one document. Each word that
    a window covers is removed when the same words also start in a document with a smaller
    ``doc_id``. Windows are judged on the input. The words left are joined by one space. A null
    text has no words, and a row with a null id keeps all. Rows with equal ids don't remove each
    other's text. Other columns are not returned.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("stamp"))
    key = ["doc_id", "stamp"]

    def once(found: DataFrame) -> DataFrame:
        return found.groupBy(*key).agg(F.first("places").alias("places"))

    known = docs.where("doc_id is not null")
    around = docs.join(once(anchors(known, size)), key, "left")
    removed = docs.join(once(repeats(around, size)), key, "left").select("doc_id", "text", "places")

    def cut(batches):
        for batch in batches:
            texts, counts, gone = [], [], []
            for text, places in zip(batch.column("text").to_pylist(), batch.column("places").to_pylist(), strict=True):
                words = (text or "").encode().split()
                counts.append(len(words))
                if places:
                    first = np.frombuffer(places, np.uint32).astype(np.int64)
                    change = np.zeros(len(words) + 1, np.int64)
                    change[first] += 1
                    change[first + size] -= 1
                    words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
                gone.append(counts[-1] - len(words))
                texts.append(b" ".join(words).decode())
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "text": pa.array(texts, pa.string()),
                                   "n_words": pa.array(counts, pa.int64()), "n_removed": pa.array(gone, pa.int64())})

    return removed.mapInArrow(cut, "doc_id long, text string, n_words long, n_removed long")


def document_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each text of ``documents`` without repeated passages of 50 words, as a digest."""
    kept = remove_substrings(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
