"""Totals over the whole corpus of what documents hold, given back to the documents.

Many operators ask the same question: each document has keys (hashes of words or word runs), and
for every one of its keys it needs the sum or the least value over all documents. A shuffle with a
row per document and key would move tens of bytes for each. Here a task packs its documents' keys
into one binary row for each range of keys, sorted, so that a key costs a few bytes; the range's
task answers each pack with one value per key, and the answers meet again by pack.

Each pack asks once for a key, however many of its documents have it, so a key that a third of all
documents share arrives once per pack and not once per document.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from shopstream.llm.wordhash import slices

PACKED = "place long, pack long, part int, body binary"
OWN = -1


def packed_keys(keys: np.ndarray, size: int) -> bytes:
    """The first ``size`` bytes of sorted 64-bit keys, one byte place after the other, which
    lets the shuffle's compression remove the leading ones."""
    return keys.astype(">u8").view(np.uint8).reshape(-1, 8)[:, :size].T.tobytes()


def unpacked_keys(body: bytes, size: int) -> np.ndarray:
    planes = np.frombuffer(body, np.uint8).reshape(size, -1)
    full = np.zeros((planes.shape[1], 8), np.uint8)
    full[:, :size] = planes.T
    return full.view(">u8").ravel().astype(np.uint64)


def truncated(keys: np.ndarray, size: int) -> np.ndarray:
    return keys & np.uint64((0xFFFFFFFFFFFFFFFF << (8 * (8 - size))) & 0xFFFFFFFFFFFFFFFF)


def small(values: np.ndarray) -> np.ndarray:
    """The same whole numbers in the narrowest unsigned type that holds them."""
    return values.astype(np.min_scalar_type(int(values.max()) if len(values) else 0))


def merged(keys: np.ndarray, values: np.ndarray, least: bool) -> tuple[np.ndarray, np.ndarray]:
    """First places of the distinct keys of a sorted array, and the sum or least value of each."""
    if not len(keys):
        return np.empty(0, np.int64), values
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    return first, (np.minimum if least else np.add).reduceat(values, first)


def joined(arrays: list[np.ndarray], kind: type) -> np.ndarray:
    return np.concatenate([np.empty(0, kind), *arrays]).astype(kind, copy=False)


def rows(places: list, packs: list, parts: list, bodies: list) -> dict:
    return {"place": pa.array(places, pa.int64()), "pack": pa.array(packs, pa.int64()),
            "part": pa.array(parts, pa.int32()), "body": pa.array(bodies, pa.binary())}


def key_totals(docs: DataFrame, text: str, describe: Callable, conclude: Callable, schema: str,
               how: str = "sum", key_bytes: int = 6, give_keys: bool = False,
               summary: Callable | None = None) -> DataFrame:
    """Rows that ``conclude`` makes of each pack of documents and its keys' totals.

    ``describe(batch)`` returns ``(keys, values, columns, own)`` for a record batch of ``docs``:
    64-bit keys in any order, perhaps repeated; a whole number for each; a list of arrays that
    are as long; and anything that can be pickled. ``conclude(own, columns, totals, keys, summed)``
    returns a record batch of ``schema``. ``columns`` are sorted by key, and ``totals`` has for each
    entry the sum or least value (``how``) of its key's numbers in all documents.

    Keys count as equal when their first ``key_bytes`` bytes are. With ``give_keys``, ``keys`` holds
    these bytes of each key whose total is over 1, and 0 for the others. ``summary(keys, totals)``
    makes an array from the distinct keys of a range; ``summed`` is their sum over all ranges.
    """
    parts = max(1, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    least = how == "min"

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = TaskContext.get().partitionId() << 32
        for batch in (piece for whole in batches for piece in slices(whole, text)):
            keys, values, columns, own = describe(batch)
            keys = truncated(keys, key_bytes)
            order = np.argsort(keys)
            keys, values = keys[order], np.asarray(values, np.int64)[order]
            first, totals = merged(keys, values, least)
            repeats = np.diff(np.r_[first, len(keys)])
            bodies = [pickle.dumps((own, [x[order] for x in columns], small(repeats)), 5)]
            keys = keys[first]
            part = (keys >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
            ends = np.searchsorted(part, np.arange(parts + 1, dtype=np.uint64))
            for a, b in zip(ends[:-1], ends[1:], strict=True):
                base = int(totals[a:b].min()) if b > a else 0
                bodies.append(pickle.dumps((packed_keys(keys[a:b], key_bytes), base, small(totals[a:b] - base)), 5))
            yield pa.record_batch(rows([pack % parts, *range(parts)], [pack] * (parts + 1), [OWN, *range(parts)], bodies))
            pack += 1

    def answer(table: pa.Table) -> pa.Table:
        packs, numbers, bodies = (table[x].to_pylist() for x in ("pack", "part", "body"))
        asked = [i for i, part in enumerate(numbers) if part != OWN]
        keys, values, ends = [], [], [0]
        for i in asked:
            packed, base, above = pickle.loads(bodies[i])
            keys.append(unpacked_keys(packed, key_bytes))
            values.append(above.astype(np.int64) + base)
            ends.append(ends[-1] + len(above))
        keys, values = joined(keys, np.uint64), joined(values, np.int64)
        order = np.argsort(keys, kind="stable")
        first, totals = merged(keys[order], values[order], least)
        more = summary(keys[order][first], totals) if summary else None
        values[order] = np.repeat(totals, np.diff(np.r_[first, len(keys)]))
        for i, a, b in zip(asked, ends[:-1], ends[1:], strict=True):
            total = values[a:b]
            base = int(total.min()) if b > a else 0
            known = packed_keys(keys[a:b][total > 1], key_bytes) if give_keys else b""
            bodies[i] = pickle.dumps((known, base, small(total - base), more), 5)
        return pa.table(rows(packs, packs, numbers, bodies))

    def close(table: pa.Table) -> pa.Table:
        numbers, bodies = table["part"].to_numpy(), table["body"].to_pylist()
        loaded = [pickle.loads(bodies[i]) for i in np.argsort(numbers)]
        (own, columns, repeats), answers = loaded[0], loaded[1:]
        totals = joined([above.astype(np.int64) + base for _, base, above, _ in answers], np.int64)
        keys = None
        if give_keys:
            keys = np.zeros(len(totals), np.uint64)
            keys[totals > 1] = joined([unpacked_keys(x[0], key_bytes) for x in answers], np.uint64)
            keys = np.repeat(keys, repeats)
        summed = sum(x[3] for x in answers) if summary else None
        return pa.Table.from_batches([conclude(own, columns, np.repeat(totals, repeats), keys, summed)])

    asked = docs.mapInArrow(ask, PACKED)
    answered = asked.groupBy("place").applyInArrow(answer, PACKED)
    return answered.groupBy("pack").applyInArrow(close, schema)
