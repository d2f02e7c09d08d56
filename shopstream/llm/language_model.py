"""Scores of texts by a log-bilinear language model over word classes.

A token's class comes from its last two bytes, so every word has one, also an unseen word. The
log-bilinear model predicts a class from the two classes before it: a linear map of their vectors
gives a vector, and its products with the classes' vectors give their scores. It is trained by
noise-contrastive estimation with numpy on the counts of class triples of all training texts. One batch
of matrix products then gives the normalised log-probabilities of all classes after all pairs.
Within its class, a word has the share of its count over all training texts, plus one.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shopstream.llm.keytotals import key_totals, small
from shopstream.llm.wordhash import byte_table, hash_words, mix, slices

CLASSES = 128
START, END = 0, 1
END_KEY = np.uint64(0x5851F42D4C957F00 | END)
HELD_OUT = (7, 2)
SCORES = ("doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
          "base_score double, score double")


def is_held_out(ids: list, fold: tuple[int, int] = HELD_OUT) -> np.ndarray:
    """Whether each document is kept from training: its id's CRC-32 as text, modulo the fold."""
    return np.array([zlib.crc32(str(i).encode()) % fold[0] == fold[1] for i in ids], bool)


def tokens(column: pa.Array, table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys and classes of all tokens, each text's end included, and each row's offsets in them.
    The last bits of a key are its class."""
    tails = [np.empty(0, np.uint16)]
    words, ends = hash_words(column, table, tails)
    kinds = (mix(np.concatenate(tails)) % np.uint64(CLASSES - 2) + np.uint64(2))
    keys = (words & ~np.uint64(CLASSES - 1)) | kinds
    keys, kinds = np.insert(keys, ends[1:], END_KEY), np.insert(kinds, ends[1:], END)
    return keys, kinds.astype(np.int64), ends + np.arange(len(ends))


def triples(kinds: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Each token's class with the two before it, as one number; texts begin after two starts."""
    first, second = np.roll(kinds, 1), np.roll(kinds, 2)
    starts = ends[:-1]
    first[starts] = second[starts] = START
    second[starts[np.diff(ends) > 1] + 1] = START
    return (second * CLASSES + first) * CLASSES + kinds


def triple_counts(docs: DataFrame, table: np.ndarray, fold: tuple[int, int]) -> np.ndarray:
    """Counts of class triples over all training texts: a cube of fixed size."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CLASSES ** 3, np.int64)
        for batch in (piece for whole in batches for piece in slices(whole, "text")):
            _, kinds, ends = tokens(batch.column("text"), table)
            train = np.repeat(~is_held_out(batch.column("doc_id").to_pylist(), fold), np.diff(ends))
            total += np.bincount(triples(kinds, ends)[train], minlength=len(total))
        cube = total.reshape(CLASSES, -1)
        yield pa.record_batch({"second": pa.array(range(CLASSES), pa.int32()), "counts": pa.array([
            x.astype(np.uint32 if x.max() < 2 ** 32 else np.int64).tobytes() for x in cube], pa.binary())})

    def add(table: pa.Table) -> pa.Table:
        total = np.zeros(CLASSES ** 2, np.int64)
        for body in table["counts"].to_pylist():
            total += np.frombuffer(body, np.uint32 if len(body) == 4 * len(total) else np.int64)
        return pa.table({"second": table["second"][:1], "counts": pa.array([total.tobytes()], pa.binary())})

    cube = np.zeros((CLASSES, CLASSES ** 2), np.int64)
    for row in docs.mapInArrow(count, "second int, counts binary").groupBy("second").applyInArrow(add, "second int, counts binary").toLocalIterator():
        cube[row.second] = np.frombuffer(row.counts, np.int64)
    return cube.reshape(CLASSES, CLASSES, CLASSES)


def train(cube: np.ndarray, size: int = 24, noise: float = 10, steps: int = 200, rate: float = 0.05, seed: int = 0) -> np.ndarray:
    """Log10 probabilities ``[second, first, next]`` of a log-bilinear model fitted to the counts.

    Noise-contrastive estimation tells the observed classes from ``noise`` times as many drawn from the
    classes' overall shares. Contexts repeat often, so both sides are summed by context.
    """
    counts = cube.reshape(-1, CLASSES).astype(np.float32)
    counts /= max(1, counts.sum())
    share = np.log((cube.sum((0, 1)) + 1) / (cube.sum() + CLASSES)).astype(np.float32)
    drawn = noise * counts.sum(1, keepdims=True) * np.exp(share)
    random = np.random.default_rng(seed)
    model = [random.normal(0, s, shape).astype(np.float32) for s, shape in (
        (0.3, (CLASSES, size)), (0.3, (CLASSES, size)), (0.3, (size, size)), (0.3, (size, size)))] + [share.copy()]
    moment, square = [np.zeros_like(x) for x in model], [np.zeros_like(x) for x in model]

    def scores(context: np.ndarray, out: np.ndarray, one: np.ndarray, two: np.ndarray, bias: np.ndarray) -> tuple:
        vector = ((context @ two)[:, None] + (context @ one)[None]).reshape(-1, size)
        return vector, vector @ out.T + bias

    for step in range(1, steps + 1):
        context, out, one, two, _ = model
        vector, score = scores(*model)
        real = 1 / (1 + np.exp(-np.clip(score - share - np.log(noise), -30, 30)))
        slope = counts * (1 - real) - drawn * real
        back = (slope @ out).reshape(CLASSES, CLASSES, size)
        by_two, by_one = back.sum(1), back.sum(0)
        slopes = [by_two @ two.T + by_one @ one.T, slope.T @ vector, context.T @ by_one, context.T @ by_two, slope.sum(0)]
        for value, g, m, s in zip(model, slopes, moment, square, strict=True):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            value += rate * (1 - step / (steps + 1)) * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-9)
    score = scores(*model)[1]
    score -= score.max(1, keepdims=True)
    return ((score - np.log(np.exp(score).sum(1, keepdims=True))) / np.log(10)).ravel()


def score_texts(docs: DataFrame, fold: tuple[int, int] = HELD_OUT) -> DataFrame:
    """Log10 probability of each whole text, by the model (``score``) and by word counts alone.

    Tokens are words between white space, A-Z lower-cased, and one end for each text. A null or empty text is
    only an end. All texts are scored; those of the fold (:func:`is_held_out`) are not learnt from.
    ``base_score`` sums ``log10((c + 1) / (N + V + 1))``, where ``c`` is a token's count in the training
    texts, ``N`` their tokens (``train_tokens``) and ``V`` their distinct ones; ``n_known`` counts
    tokens with ``c > 0``. The model gives each class one unseen word of count 0.
    """
    docs, table = docs.select("doc_id", "text"), byte_table(lower=True)
    chances = docs.sparkSession.sparkContext.broadcast(train(triple_counts(docs, table, fold)))

    def describe(batch: pa.RecordBatch) -> tuple:
        keys, kinds, ends = tokens(batch.column("text"), table)
        ids = batch.column("doc_id").to_pylist()
        out, lengths = is_held_out(ids, fold), np.diff(ends)
        learnt = np.add.reduceat(chances.value[triples(kinds, ends)].astype(np.float64), ends[:-1])
        return keys, np.repeat(~out, lengths), [small(np.repeat(np.arange(len(ids)), lengths)), kinds.astype(np.uint8)], (ids, out, lengths, learnt)

    def summary(keys: np.ndarray, totals: np.ndarray) -> np.ndarray:
        """Distinct tokens, all tokens, and the sum of counts plus one in each class."""
        seen = totals > 0
        kinds = (keys[seen] & np.uint64(CLASSES - 1)).astype(np.int64)
        return np.r_[seen.sum(), totals.sum(), np.bincount(kinds, totals[seen] + 1, CLASSES)]

    def conclude(own: tuple, columns: list, totals: np.ndarray, _: None, summed: np.ndarray) -> pa.RecordBatch:
        ids, out, lengths, learnt = own
        doc, kinds = columns
        distinct, count, weights = summed[0], summed[1], summed[2:] + 1
        weights[END] = max(1, weights[END] - 1)  # a text's end is the only token of its class
        logs = np.log10(totals + 1)

        def each(values: np.ndarray) -> np.ndarray:
            return np.bincount(doc, values, len(ids))

        return pa.record_batch({
            "doc_id": pa.array(ids, pa.int64()), "held_out": pa.array(out), "n_tokens": pa.array(lengths, pa.int64()),
            "n_known": pa.array(each(totals > 0).astype(np.int64)), "train_tokens": pa.array([int(count)] * len(ids), pa.int64()),
            "base_score": pa.array(each(logs) - lengths * np.log10(count + distinct + 1)),
            "score": pa.array(learnt + each(logs - np.log10(weights)[kinds]))})

    return key_totals(docs, "text", describe, conclude, SCORES, key_bytes=8, summary=summary)


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all texts of ``documents``."""
    return score_texts(spark.read.parquet(f"{data_dir}/documents.parquet"))
