"""Files of token ids in a canonical, length-limited Huffman code, and their reader.

A file is a Parquet table of blocks (``part`` and the ``first`` token's place in it). A block holds whole
documents and can be read alone: their ids and numbers of tokens, the code's bits (``bits``, first bit highest), and the bit
offset of every 256th token (``marks``). The decoder follows all marks at once, with one table
look-up for each token. The code's lengths, which define it, are the file ``code`` beside the blocks.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.config import job_dir
from shopstream.llm.wordhash import POWERS, byte_table, mix, slices, text_buffers

LONGEST_CODE = 20
MARK_EVERY = 256
BLOCK_TOKENS = 1 << 18
CACHED_PIECES = 1_000_000
#: White space beyond space and 0x09-0x0D, next to which a text can't be cut safely.
RARE_SPACES = "[\\x{1C}-\\x{1F}\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
BLOCKS = "part int, first long, tokens long, doc_ids binary, lengths binary, marks binary, bits binary"


class PieceEncoder:
    """Encodes columns of texts with a byte-level BPE tokenizer, each distinct piece once.

    Such tokenizers split texts before white space and never join tokens over a split, so a text's ids
    are those of its pieces: a run of white space and what follows it.
    """

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)  # a token's text has a sign for each byte
        self.bytes[list(vocabulary.values())] = [len(x) for x in vocabulary]
        self.forget()
        self.table = byte_table(lower=False)
        self.space = self.table == 0
        self.table[self.space] = mix(np.flatnonzero(self.space).astype(np.uint64) + np.uint64(1 << 20))

    def forget(self) -> None:
        """Empty the cache: hashes of pieces in ascending order, and where each one's ids lie in one array."""
        self.known, self.begins = np.empty(0, np.uint64), np.empty(0, np.int64)
        self.sizes, self.ids = np.empty(0, np.int32), np.empty(0, np.uint32)

    def learn(self, names: np.ndarray, encoded: list[bytes]) -> None:
        """Add pieces that the cache does not hold yet; ``names`` are their hashes, in ascending order."""
        sizes = np.array([len(x) // 4 for x in encoded], np.int32)
        begins = np.cumsum(sizes, dtype=np.int64) - sizes + len(self.ids)
        place = np.searchsorted(self.known, names)
        self.known, self.begins, self.sizes = (np.insert(old, place, new) for old, new in
                                               ((self.known, names), (self.begins, begins), (self.sizes, sizes)))
        self.ids = np.concatenate([self.ids, np.frombuffer(b"".join(encoded), np.uint32)])

    def unknown(self, names: np.ndarray) -> np.ndarray:
        """Places in ``names`` of the hashes that the cache does not hold."""
        if not len(self.known):
            return np.arange(len(names))
        return np.flatnonzero(self.known[np.minimum(np.searchsorted(self.known, names), len(self.known) - 1)] != names)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        # few at a time, as the tokenizer's own results take some hundred bytes a token
        return [np.array(x.ids, np.uint32) for at in range(0, len(texts), 32)
                for x in self.tokenizer.encode_batch_fast(texts[at: at + 32], add_special_tokens=False)]

    def encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """Ids of each piece. Those that begin with white space and end without are encoded as one text for
        many, which costs half, and parted by their numbers of bytes."""
        out = [b""] * len(pieces)
        plain = [i for i, x in enumerate(pieces) if x[0] in " \t\n\v\f\r" and not x[-1].isspace()]
        groups = [plain[i: i + 500] for i in range(0, len(plain), 500)]
        for group, ids in zip(groups, self.encode(["".join([pieces[i] for i in group]) for group in groups]), strict=True):
            ends = np.cumsum([len(pieces[i].encode()) for i in group])
            cuts = np.searchsorted(np.cumsum(self.bytes[ids]), ends) + 1
            body, at = ids.tobytes(), 0
            for i, cut in zip(group, (cuts * 4).tolist(), strict=True):
                out[i], at = body[at:cut], cut
        others = sorted(set(range(len(pieces))) - set(plain))
        for i, ids in zip(others, self.encode([pieces[i] for i in others]), strict=True):
            out[i] = ids.tobytes()
        return out

    def column(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a column's texts, in order, and the number of each row."""
        data, offsets = text_buffers(column)
        if not len(data):
            return np.empty(0, np.uint32), np.zeros(len(column), np.int64)
        space = self.space[data]
        first = space.copy()
        first[1:] &= ~space[:-1]
        first[offsets[:-1][np.diff(offsets) > 0]] = True
        start = np.flatnonzero(first)
        up, down = POWERS.upto(1 << 17)
        hashes = []
        ends = np.append(start[1:], len(data))
        at = 0
        while at < len(start):  # as many pieces as the powers reach, or one long one
            to = max(at + 1, int(np.searchsorted(ends, start[at] + (1 << 17), "right")))
            if ends[to - 1] - start[at] > len(up):
                up, down = POWERS.upto(int(ends[to - 1] - start[at]))
            part = data[start[at]: ends[to - 1]]
            place = start[at:to] - start[at]
            hashes.append(mix(np.add.reduceat(self.table[part] * up[:len(part)], place) * down[place]))
            at = to
        codes, names = pd.factorize(np.concatenate(hashes), sort=True)
        where = np.empty(len(names), np.int64)
        where[codes[::-1]] = np.arange(len(codes))[::-1]
        new = self.unknown(names)
        if len(self.known) + len(new) > CACHED_PIECES:
            self.forget()
            new = np.arange(len(names))
        if len(new):
            view = data.tobytes()
            self.learn(names[new], self.encode_pieces([view[start[i]: ends[i]].decode() for i in where[new].tolist()]))
        place = np.searchsorted(self.known, names)[codes]
        begins, sizes = self.begins[place], self.sizes[place].astype(np.int64)
        total = np.cumsum(sizes)
        out = self.ids[np.repeat(begins - (total - sizes), sizes) + np.arange(total[-1])]
        rows = np.searchsorted(start, offsets)
        return out, np.diff(np.r_[0, total][rows])


ENCODERS: dict[str, PieceEncoder] = {}


def encode_column(column: pa.Array, path: str) -> list[np.ndarray]:
    """Token ids of each text; null is empty. A worker process keeps its encoder between tasks."""
    if path not in ENCODERS:
        ENCODERS[path] = PieceEncoder(path)
    ids, counts = ENCODERS[path].column(column)
    out = np.split(ids, np.cumsum(counts)[:-1]) if len(counts) else []
    for row in np.flatnonzero(pc.match_substring_regex(column, RARE_SPACES).fill_null(False).to_numpy(zero_copy_only=False)):
        out[row] = ENCODERS[path].encode([column[int(row)].as_py()])[0]
    return out


def code_lengths(counts: np.ndarray, longest: int = LONGEST_CODE) -> np.ndarray:
    """Bits of each symbol's code: the shortest total with no code over ``longest`` (package-merge)."""
    lengths = np.zeros(len(counts), np.uint8)
    used = np.flatnonzero(counts)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    used = used[np.argsort(counts[used], kind="stable")]
    weights = counts[used].astype(np.int64)
    levels, merged = [], weights
    plain = np.ones(len(weights), bool)
    for _ in range(longest - 1):
        levels.append(plain)
        pairs = merged[: len(merged) // 2 * 2].reshape(-1, 2).sum(1)
        both = np.concatenate([weights, pairs])
        order = np.argsort(both, kind="stable")
        merged, plain = both[order], order < len(weights)
    take = 2 * len(weights) - 2
    for plain in [plain, *levels[::-1]]:
        number = int(plain[:take].sum())
        lengths[used[:number]] += 1
        take = 2 * (take - number)
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """Codes by length, then symbol; the first ones of a length follow the last of the shorter ones."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    steps = np.int64(1) << (LONGEST_CODE - lengths[order].astype(np.int64))
    codes = np.zeros(len(lengths), np.uint64)
    codes[order] = (np.cumsum(steps) - steps) >> (LONGEST_CODE - lengths[order].astype(np.int64))
    return codes


def pack(ids: np.ndarray, codes: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The codes of ``ids`` as big-endian 32-bit words, and the bit offset of every marked one."""
    sizes = lengths[ids].astype(np.int64)
    offset = np.cumsum(sizes) - sizes
    shifted = codes[ids] << (64 - (offset & 31) - sizes).astype(np.uint64)
    word = offset >> 5
    words = np.zeros(word[-1] + 3, np.uint64)
    first = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
    words[word[first]] |= np.bitwise_or.reduceat(shifted >> np.uint64(32), first)
    words[word[first] + 1] |= np.bitwise_or.reduceat(shifted & np.uint64(0xFFFFFFFF), first)
    return words.astype(">u4"), offset[::MARK_EVERY]


def decode_table(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Symbol and code length for every value of the next ``LONGEST_CODE`` bits."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    repeats = 1 << (LONGEST_CODE - lengths[order].astype(np.int64))
    symbols = np.zeros(1 << LONGEST_CODE, np.uint32)
    symbols[: repeats.sum()] = np.repeat(order, repeats)
    return symbols, lengths[symbols]


def unpack(bits: bytes, marks: np.ndarray, count: int, table: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The ``count`` ids of a block, decoded from all marks side by side."""
    words = np.frombuffer(bits, ">u4").astype(np.uint64)
    pairs = words[:-1] << np.uint64(32) | words[1:]
    at = marks.astype(np.int64)
    out = np.empty((MARK_EVERY, len(marks)), np.uint32)
    last = (len(pairs) - 1) * 32
    for step in range(MARK_EVERY):
        at = np.minimum(at, last)  # the last mark has fewer tokens
        peek = pairs[at >> 5] << (at & 31).astype(np.uint64) >> np.uint64(64 - LONGEST_CODE)
        out[step] = table[0][peek]
        at += table[1][peek]
    return out.T.ravel()[:count]


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end: int = 0) -> None:
    """Writes the token ids of all texts, with the id ``end`` after each, in ascending ``doc_id`` order.

    A null text is empty; null ids come first. Rows with equal ids stay rows of their own. ``path`` must not exist.
    """
    spark = docs.sparkSession
    encoded = job_dir(spark, "token-ids")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (piece for whole in batches for piece in slices(whole, "text", 4 << 20)):
            ids = [np.append(x, end).astype(np.uint32) for x in encode_column(batch.column("text"), tokenizer)]
            # byte places side by side, which compresses better
            planes = [x.view(np.uint8).reshape(-1, 4).T[:3].tobytes() for x in ids]
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "ids": pa.array([pa.compress(x, "zstd", asbytes=True) for x in planes], pa.binary()),
                                   "n": pa.array([len(x) for x in ids], pa.int64())})

    def expand(body: bytes, n: int) -> np.ndarray:
        planes = np.frombuffer(pa.decompress(body, 3 * n, "zstd"), np.uint8).reshape(3, n).astype(np.uint32)
        return planes[0] | planes[1] << 8 | planes[2] << 16

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1, np.int64)
        for batch in batches:
            for body, n in zip(batch.column("ids").to_pylist(), batch.column("n").to_pylist(), strict=True):
                found = np.bincount(expand(body, n))
                if len(found) > len(total):
                    total = np.pad(total, (0, len(found) - len(total)))
                total[: len(found)] += found
        used = np.flatnonzero(total)
        yield pa.record_batch({"id": pa.array(used, pa.int64()), "n": pa.array(total[used], pa.int64())})

    docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids binary, n long").write.option("compression", "none").parquet(encoded)
    ids = spark.read.parquet(encoded)
    counts = ids.mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect()
    total = np.zeros(1 + max((row.id for row in counts), default=0), np.int64)
    for row in counts:
        total[row.id] = row.n
    lengths = code_lengths(total)
    spark.createDataFrame([(bytearray(lengths.tobytes()),)], "lengths binary").write.parquet(f"{path}/code")
    code = spark.sparkContext.broadcast((canonical_codes(lengths), lengths))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, first, names, held, size = TaskContext.get().partitionId(), 0, [], [], 0

        def full() -> pa.RecordBatch:
            words, marks = pack(np.concatenate(held), *code.value)
            known = pa.array(names, pa.int64())
            sizes = np.array([len(x) for x in held], np.int64)
            nulls = np.where(known.is_null().to_numpy(zero_copy_only=False), -sizes, sizes)  # a negative length marks a null id
            bodies = {"doc_ids": known.fill_null(0).to_numpy(), "lengths": nulls, "marks": marks.astype(np.int64), "bits": words}
            return pa.record_batch({"part": pa.array([part], pa.int32()), "first": pa.array([first], pa.int64()),
                                    "tokens": pa.array([size], pa.int64()), **{name: pa.array([x.tobytes()], pa.binary()) for name, x in bodies.items()}})

        for batch in batches:
            for name, body, n in zip(*(batch.column(x).to_pylist() for x in ("doc_id", "ids", "n")), strict=True):
                names.append(name)
                held.append(expand(body, n))
                size += n
                if size >= BLOCK_TOKENS:
                    yield full()
                    first, names, held, size = first + size, [], [], 0
        if held:
            yield full()

    ordered = ids.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(blocks, BLOCKS).write.option("compression", "none").parquet(f"{path}/blocks")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids)`` of each document in the files; ``ids`` are little-endian unsigned
    32-bit integers, and ``start`` counts the ids of all documents before it."""
    lengths = np.frombuffer(spark.read.parquet(f"{path}/code").first().lengths, np.uint8)
    files = spark.read.parquet(f"{path}/blocks")

    before, total = {}, 0
    for row in sorted(files.groupBy("part").agg(F.sum("tokens").alias("n")).collect()):
        before[row.part], total = total, total + row.n

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = decode_table(lengths)
        for batch in batches:
            for row in batch.to_pylist():
                signed = np.frombuffer(row["lengths"], np.int64)
                counts = np.abs(signed)
                ids = unpack(row["bits"], np.frombuffer(row["marks"], np.int64), int(counts.sum()), table)
                ends = np.cumsum(counts)
                yield pa.record_batch({
                    "doc_id": pa.array(np.frombuffer(row["doc_ids"], np.int64), pa.int64(), mask=signed < 0),
                    "start": pa.array(before[row["part"]] + row["first"] + ends - counts, pa.int64()),
                    "n_tokens": pa.array(counts, pa.int64()),
                    "ids": pa.array([ids[a:b].astype("<u4").tobytes() for a, b in zip(ends - counts, ends, strict=True)], pa.binary())})

    return files.mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary")


def token_digest(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Writes token files of ``docs`` below the checkpoint folder and reads them back: place, number and CRC-32 of each document's ids."""
    path = job_dir(docs.sparkSession, "token-files")
    write_tokens(docs, path, tokenizer)
    return read_tokens(docs.sparkSession, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token files of the table ``documents``, in the vocabulary ``byte_bpe_50k.json`` of ``TOKENIZER_DIR``."""
    return token_digest(spark.read.parquet(f"{data_dir}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
