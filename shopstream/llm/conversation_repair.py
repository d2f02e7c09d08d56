"""Repair of conversations whose turns are missing, empty, repeated, cut off or under the wrong role.

Each conversation gets the cheapest edits that leave an optional system turn and then pairs of a user and an assistant turn
(:mod:`.turn_costs` has the costs and the tables that find them). Only hashes of the texts are sorted, by conversation and
turn, into slices of bounded size, whatever the length of a conversation. A conversation over several slices is solved in
three steps: what each slice does for every state that it may begin and end in, the chain of these, and the slices' edits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.config import materialize
from shopstream.llm import turn_costs
from shopstream.llm.turn_costs import COMPLETED, CUT, DELETE, DELETED, INITIALS, INSERT, RENAME, START, trace, vectors_after

#: Bits of a row's place within its slice.
SLICE_BITS = 16
#: A character that is more than space, and a text that ends as a sentence does.
SHOWN, ENDED = "[^\\x20\\x09-\\x0D]", "[.!?][\\x20\\x09-\\x0D]*\\z"
#: First letters of two turns that may follow each other.
LAWFUL = ("su", "ua", "au")
LINK = "slice long, talk long, vector int, state int, initial int, last boolean"
END = "slice long, talk long, initial int, vectors binary, states binary"
EDIT = "slice long, place long, talk long, row_key long, said long, edits string, roles string, cost long, blank long, duplicate long, truncated long, illegal long"
PRICES = {"D": DELETE, "I": INSERT, "R": RENAME}
NO_ID = -(2**63)


def keyed(turns: DataFrame) -> DataFrame:
    """``turns`` with nulls as one space and hashes: ``said`` of role and text, ``row_key`` also of conversation and turn."""
    blank = [F.coalesce(F.col(x), F.lit(" ")).alias(x) for x in ("role", "text")]
    said = F.xxhash64(F.lit(1), "role", "text")
    return (turns.select(F.coalesce("conv_id", F.lit(NO_ID)).cast("long").alias("talk"), "turn", *blank)
            .withColumn("said", said).withColumn("row_key", F.xxhash64("talk", F.coalesce(F.col("turn").cast("string"), F.lit("")), "text", "role")))


def sorted_turns(turns: DataFrame) -> DataFrame:
    """One row for equal rows of a turn (``copies``), with its ``place`` in the order of conversation, turn, role and text.

    Texts that share 64 characters are in the order of a hash. ``blank``, ``repeated`` (role and text were seen in an
    earlier turn) and ``cut`` tell what is wrong with the row.
    """
    facts = keyed(turns).select(
        "talk", "turn", "role", F.left("text", F.lit(64)).alias("head"), "said", "row_key",
        (~F.col("text").rlike(SHOWN)).alias("blank"), (~F.col("text").rlike(ENDED)).alias("cut"))
    order = ["talk", "turn", "role", "head", "said", "row_key"]
    facts = facts.groupBy(*order, "blank", "cut").agg(F.count("*").alias("copies"))
    initial = F.instr(F.lit(INITIALS), F.left("role", F.lit(1))) - 1
    placed = (facts.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id())
              .select("talk", "turn", "said", "row_key", "blank", "cut", "copies", "place", F.greatest(initial, F.lit(0)).alias("initial")))
    placed, _ = materialize(placed, "turns")
    first = placed.groupBy("talk", "said").agg(F.min("place").alias("first"), F.count("*").alias("times")).where("times > 1")
    again = placed.join(first, ["talk", "said"]).where("place > first").select("place", F.lit(True).alias("repeated"))
    rows = placed.join(again, "place", "left").withColumn("repeated", F.coalesce("repeated", F.lit(False)))
    return materialize(rows.withColumn("slice", F.shiftright("place", SLICE_BITS)), "turns")[0]


def in_order(table: pa.Table) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray]:
    """Columns of a slice by place, with the symbol of each row, and first row and length of its conversations."""
    rows = {name: table[name].to_numpy() for name in ("place", "talk", "initial", "blank", "repeated", "cut", "copies", "row_key", "said") if name in table.column_names}
    order = np.argsort(rows["place"])
    rows = {name: values[order] for name, values in rows.items()}
    rows["symbol"] = np.where(rows["blank"] | rows["repeated"], DELETED, 2 * rows["initial"] + rows["cut"]).astype(np.int64)
    first = np.flatnonzero(np.r_[True, rows["talk"][1:] != rows["talk"][:-1]])
    return rows, first, np.diff(np.r_[first, len(order)])


def slice_ends(table: pa.Table) -> pa.Table:
    """What the first and the last conversation of a slice, which others may continue, do for every vector after
    and state before them."""
    rows, first, lengths = in_order(table)
    kinds, found = len(turn_costs.tables().before), []
    for run in sorted({0, len(first) - 1}):
        symbols = rows["symbol"][first[run]:first[run] + lengths[run]]
        after, before = vectors_after(np.tile(symbols, kinds), np.full(kinds, len(symbols)), np.arange(kinds))
        every = np.repeat(after.reshape(kinds, -1), 4, axis=0).ravel()
        _, states = trace(np.tile(symbols, 4 * kinds), every, np.full(4 * kinds, len(symbols)), np.tile(np.arange(4), kinds))
        found.append({"slice": table["slice"][0].as_py(), "talk": int(rows["talk"][first[run]]), "initial": int(rows["initial"][first[run] + lengths[run] - 1]),
                      "vectors": before.astype(np.uint8).tobytes(), "states": states.astype(np.uint8).tobytes()})
    return pa.Table.from_pylist(found, pa.schema([("slice", pa.int64()), ("talk", pa.int64()), ("initial", pa.int32()), ("vectors", pa.binary()), ("states", pa.binary())]))


def chained(table: pa.Table) -> pa.Table:
    """The vector after and the state before each part of one conversation, from what its parts do."""
    parts = table.sort_by("slice").to_pylist()
    vector, state, initial = 0, START, -1
    for part in reversed(parts):
        part["vector"], vector = vector, part["vectors"][vector]
    for part in parts:
        part["state"], state = state, part["states"][4 * part["vector"] + state]
        part["before"], initial = initial, part["initial"]
    return pa.table({"slice": [p["slice"] for p in parts], "talk": [p["talk"] for p in parts], "vector": pa.array([p["vector"] for p in parts], pa.int32()),
                     "state": pa.array([p["state"] for p in parts], pa.int32()), "initial": pa.array([p["before"] for p in parts], pa.int32()),
                     "last": [i == len(parts) - 1 for i in range(len(parts))]})


def slice_edits(table: pa.Table, links: pa.Table) -> pa.Table:
    """The edits of each row of a slice: letters, the roles that these give, their cost, and how many of the row's copies have each fault."""
    rows, first, lengths = in_order(table)
    vector, state, last = np.zeros(len(first), np.int64), np.full(len(first), START), np.ones(len(first), bool)
    before = np.r_[-1, rows["initial"][:-1]]
    before[first] = -1
    for link in links.to_pylist():
        run = 0 if link["talk"] == rows["talk"][0] else len(first) - 1
        vector[run], state[run], last[run], before[first[run]] = link["vector"], link["state"], link["last"], link["initial"]
    after, _ = vectors_after(rows["symbol"], lengths, vector)
    chosen, state = trace(rows["symbol"], after, lengths, state)
    known = turn_costs.tables().edits
    letters, roles = (np.array([edit[k] for edit in known], object)[chosen] for k in (0, 1))
    letters = letters + np.array(["D" * (n - 1) for n in rows["copies"]], object)
    final = first + lengths - 1
    more = np.where(last, np.array(COMPLETED, object)[state], "")
    letters[final] += np.array(["I" * len(x) for x in more], object)
    roles[final] += more
    lawful = np.zeros((4, 4), bool)
    for pair in LAWFUL:
        lawful[INITIALS.index(pair[0]), INITIALS.index(pair[1])] = True
    text = pa.array(letters, pa.string())
    cost = sum(pc.count_substring(text, letter).to_numpy() * each for letter, each in PRICES.items()).astype(np.int64)
    good = ~rows["blank"] & ~rows["repeated"]
    stays = pc.match_substring_regex(text, "[KR]").to_numpy(zero_copy_only=False)
    return pa.table({"slice": np.full(len(letters), table["slice"][0].as_py()), **{x: rows[x] for x in ("place", "talk", "row_key", "said")},
                     "edits": text, "roles": pa.array(roles, pa.string()), "cost": cost + CUT * (stays & rows["cut"]),
                     "blank": rows["copies"] * rows["blank"], "duplicate": (rows["copies"] - good) * ~rows["blank"], "truncated": (good & rows["cut"]).astype(np.int64),
                     "illegal": ((before >= 0) & ~lawful[before, rows["initial"]]) + rows["copies"] - 1})


def plan_edits(rows: DataFrame) -> DataFrame:
    """Edits for every row of :func:`sorted_turns`."""
    needed = rows.select("slice", "place", "talk", "initial", "blank", "repeated", "cut", "copies", "row_key", "said")
    ends = needed.drop("row_key", "said").groupBy("slice").applyInArrow(slice_ends, END)
    links = ends.groupBy("talk").applyInArrow(chained, LINK)
    return materialize(needed.groupBy("slice").cogroup(links.groupBy("slice")).applyInArrow(slice_edits, EDIT), "turn-edits")[0]


def conversation_id(talk: str = "talk") -> Column:
    return F.when(F.col(talk) != NO_ID, F.col(talk)).alias("conv_id")


def repaired_turns(turns: DataFrame, edits: DataFrame) -> DataFrame:
    """``(talk, place, step, role, text)`` of the turns after the edits, in the order of place and step."""
    texts = keyed(turns).groupBy("row_key", "said").agg(F.first("role").alias("old"), F.first("text").alias("text"))
    rows = edits.where("roles != ''").join(texts, ["row_key", "said"])
    # deleted turns have a letter, but no role
    turn = F.posexplode(F.split(F.replace("edits", F.lit("D"), F.lit("")), "")).alias("step", "edit")
    return (rows.select("talk", "place", "roles", "old", "text", turn).where("edit != ''")
            .withColumn("new", F.substring("roles", F.col("step") + 1, F.lit(1)))
            .select("talk", "place", "step", F.when(F.col("new") == "=", F.col("old")).when(F.col("new") == "u", "user").otherwise("assistant").alias("role"),
                    F.when(F.col("edit") == "I", "").otherwise(F.col("text")).alias("text")))


def repair(turns: DataFrame) -> DataFrame:
    """``(conv_id, place, step, role, text)``: the turns of the repaired conversations, in the order of place and step.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are left out. Rows go by turn, null first, and rows
    of one turn by role and text. Blank turns and those with a role and text seen before are deleted; others are kept,
    renamed, or deleted, and empty turns inserted, whichever is cheapest. Null roles and texts count as one space,
    null ids as one conversation; a conversation of which nothing stays has no rows.
    """
    return repaired_turns(turns, plan_edits(sorted_turns(turns))).select(conversation_id(), "place", "step", "role", "text")


def digests(turns: DataFrame) -> DataFrame:
    """``(talk, sha256)`` of each conversation's ``role:text`` lines. A task reads its conversations row by row."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        talk = digest = None
        for batch in batches:
            talks, done = batch["talk"].to_pylist(), []
            for now, role, text in zip(talks, batch["role"].to_pylist(), batch["text"].to_pylist(), strict=True):
                if now != talk:
                    if digest:
                        done.append((talk, digest.hexdigest()))
                    talk, digest = now, hashlib.sha256(f"{role}:{text}".encode())
                else:
                    digest.update(f"\n{role}:{text}".encode())
            yield pa.record_batch([pa.array([x for x, _ in done], pa.int64()), pa.array([x for _, x in done], pa.string())], ["talk", "sha256"])
        if digest:
            yield pa.record_batch([pa.array([talk], pa.int64()), pa.array([digest.hexdigest()])], ["talk", "sha256"])

    return turns.repartition("talk").sortWithinPartitions("talk", "place", "step").mapInArrow(read, "talk long, sha256 string")


def repair_report(turns: DataFrame) -> DataFrame:
    """What was wrong with each conversation, and its repair: ``(conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit, repaired_sha256)``.

    ``gaps`` counts the missing numbers between the first and last turn. Each row counts once, as ``blank``, ``duplicate``
    (role and text seen before) or ``truncated`` (does not end as a sentence), or not at all. ``illegal`` counts turns whose
    role can't follow the one before. ``audit`` has the letters of the edits in order, and ``cost`` what they cost.
    Nulls and other columns are as in :func:`repair`. No rows give no rows.
    """
    rows = sorted_turns(turns)
    edits = plan_edits(rows)
    missing = F.try_add(F.try_subtract(F.max("turn"), F.min("turn")), F.lit(1) - F.count("turn"))
    numbers = rows.groupBy("talk", "turn").agg(F.lit(1)).groupBy("talk").agg(F.coalesce(missing, F.lit(0)).alias("gaps"))
    sums = [F.sum(x).alias(x) for x in ("blank", "duplicate", "truncated", "illegal", "cost")]

    def letters(order: str) -> Column:
        return F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(order, "edits"))), lambda x: x["edits"]), "").alias("edits")

    audits = edits.groupBy("talk", "slice").agg(letters("place"), *sums).groupBy("talk").agg(letters("slice"), *sums)
    return (numbers.join(audits, "talk").join(digests(repaired_turns(turns, edits)), "talk", "left")
            .select(conversation_id(), "gaps", "blank", "duplicate", "truncated", "illegal", "cost", F.col("edits").alias("audit"),
                    F.coalesce("sha256", F.sha2(F.lit(b""), 256)).alias("repaired_sha256")))
