"""Vectorised 64-bit hashes of the words of Arrow string columns.

Words are runs of bytes other than ASCII white space (space and 0x09 to 0x0D). UTF-8 never uses
those bytes inside a character, so whole columns are scanned as bytes, without Python strings.
A word's hash is a polynomial in its bytes modulo 2**64, followed by a bit mixer; sequences of
words are hashed the same way over the words' hashes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute

PIECE_BYTES = 1 << 17
BASE = 0x9E3779B97F4A7C13
BASE_INVERSE = pow(BASE, -1, 1 << 64)
SEQUENCE_BASE = np.uint64(0xD1342543DE82EF93)
SPACES = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)


def mix(values: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit integers (the splitmix64 finaliser)."""
    z = values.astype(np.uint64)
    z += np.uint64(0x9E3779B97F4A7C15)
    z ^= z >> np.uint64(30)
    z *= np.uint64(0xBF58476D1CE4E5B9)
    z ^= z >> np.uint64(27)
    z *= np.uint64(0x94D049BB133111EB)
    z ^= z >> np.uint64(31)
    return z


def byte_table(lower: bool, seed: int = 0) -> np.ndarray:
    """A random 64-bit value per byte, 0 for white space; ``lower`` gives A-Z the values of a-z."""
    table = mix(np.arange(256, dtype=np.uint64) + np.uint64(seed * 256 + 1))
    if lower:
        table[65:91] = table[97:123]
    table[list(SPACES)] = 0
    return table


class Powers:
    """Powers of the hash base and of its inverse, extended when a longer piece needs them."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            up, down = np.full(n, BASE, np.uint64), np.full(n, BASE_INVERSE, np.uint64)
            up[0] = down[0] = 1
            self.up, self.down = np.multiply.accumulate(up), np.multiply.accumulate(down)
        return self.up[:n], self.down[:n]


POWERS = Powers()


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offsets of its rows in them; a null row is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset: column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return data[offsets[0]: offsets[-1]], offsets - offsets[0]


def hash_words(column: pa.Array, table: np.ndarray, tails: list | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a string column, in order, and each row's offsets in them.

    ``tails`` gets arrays with the last two bytes of each word as one number, in lower case if
    ``table`` makes no difference.
    """
    data, offsets = text_buffers(column)
    is_word = table != 0
    hashes, starts, at = [], [], 0
    while at < len(data):
        end = min(at + PIECE_BYTES, len(data))
        while end < len(data) and is_word[data[end - 1]]:  # cut behind white space or a row's end
            step = data[end: end + 4096]
            spaces = np.flatnonzero(~is_word[step])
            row_end = offsets[np.searchsorted(offsets, end)]
            if row_end == end:
                break
            end = int(min(row_end, end + (spaces[0] + 1 if len(spaces) else len(step))))
        piece = data[at:end]
        word = is_word[piece]
        first = word.copy()
        first[1:] &= ~word[:-1]
        rows = offsets[np.searchsorted(offsets, at): np.searchsorted(offsets, end)] - at
        first[rows] = word[rows]
        where = np.flatnonzero(first)
        if len(where):
            up, down = POWERS.upto(len(piece))
            hashes.append(mix(np.add.reduceat(table[piece] * up, where) * down[where]))
            starts.append(where + at)
            if tails is not None:
                last = np.append(where[1:], len(piece)) - 1
                gaps = np.maximum.accumulate(np.where(word, np.arange(len(piece)), 0))
                last = gaps[last]
                pair = np.stack([piece[last], np.where(last > where, piece[last - 1], 0)])
                if table[65] == table[97]:
                    pair += np.uint8(32) * ((pair >= 65) & (pair <= 90))
                tails.append(pair[0].astype(np.uint16) * 256 + pair[1])
        at = end
    if not hashes:
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), offsets)


def slices(batch: pa.RecordBatch, text: str, size: int = 8 << 20):
    """Parts of a record batch with about ``size`` bytes of text each, one row at least."""
    ends = np.cumsum(pa.compute.binary_length(batch.column(text)).fill_null(0).to_numpy(zero_copy_only=False))
    at = 0
    while at < batch.num_rows:
        before = ends[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(ends, before + size, "right")))
        yield batch.slice(at, end - at)
        at = end


def hash_windows(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive words; entry i covers words i to i + size - 1."""
    count = len(words) - size + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    total = words[:count].copy()
    for shift in range(1, size):
        total *= SEQUENCE_BASE
        total += words[shift: shift + count]
    return mix(total)
