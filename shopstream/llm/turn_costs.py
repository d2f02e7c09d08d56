"""Cheapest edits that put a conversation's roles in order, by precomputed tables for blocks of rows.

In order, an optional system turn is followed by user and assistant turns that alternate, from a user to an assistant;
no rows at all are in order too. What matters about the rows from some place on is the least cost from each state
before them (nothing yet, after a system, a user or an assistant turn), less the least of these. Few such cost vectors
exist, so a table tells which one comes before any block of ``BLOCK`` rows. Blocks are looked up from the last one to
the first; then each gives the vectors between its own rows, and the edits are traced from the first row on. There
the costs of all that follows are known, so among equally cheap edits the least letter can be taken at once.
"""

from __future__ import annotations

from functools import cache
from typing import NamedTuple

import numpy as np

BLOCK = 4
DELETE, RENAME, INSERT, CUT = 2, 1, 5, 5
START, SYSTEM, USER, ASSISTANT = range(4)
#: The state after the turn that may follow, other than a system turn.
FOLLOWING = (USER, USER, ASSISTANT, USER)
INITIALS = " sua"
#: Symbols of rows: twice the place of the role's initial in ``INITIALS`` (0 for others), and 1 for a text that breaks off.
DELETED, ABSENT, SYMBOLS = 8, 9, 10
#: Costs after the last row: what began has to be completed by inserted turns.
AT_END = (0, 2 * INSERT, INSERT, 0)


def before_row(after: tuple[int, ...], symbol: int) -> tuple[tuple[int, ...], list[tuple[str, str, int]]]:
    """Costs before a row, from those after it, and for each state the row's edits, their new roles (``=``: as it was)
    and the next state. The edits are letters: Delete, Insert, Keep, Rename."""
    if symbol == ABSENT:
        return after, [("", "", state) for state in range(4)]
    options = []
    for state in range(4):
        ways = {"D": (DELETE + after[state], "", state)}
        if symbol != DELETED:
            role, cut = symbol // 2, CUT * (symbol % 2)
            if role and (role == FOLLOWING[state] or (role, state) == (SYSTEM, START)):
                ways["K"] = (cut + after[role], "=", role)
            ways["R"] = (RENAME + cut + after[FOLLOWING[state]], INITIALS[FOLLOWING[state]], FOLLOWING[state])
        options.append(ways)
    costs = [min(way[0] for way in ways.values()) for ways in options]
    for _ in range(3):
        costs = [min(cost, INSERT + costs[FOLLOWING[state]]) for state, cost in enumerate(costs)]
    edits = []
    for state in range(4):
        letters = roles = ""
        while not letters or letters[-1] == "I":
            ways = options[state] | {"I": (INSERT + costs[FOLLOWING[state]], INITIALS[FOLLOWING[state]], FOLLOWING[state])}
            letter = min(x for x, way in ways.items() if way[0] == costs[state])
            letters, roles, state = letters + letter, roles + ways[letter][1], ways[letter][2]
        edits.append((letters, roles, state))
    return tuple(costs), edits


class Tables(NamedTuple):
    """Vectors are numbered; 0 is :data:`AT_END`. ``within[v, block]`` has the vectors after each row of a block that ends
    in vector v, ``before[v, block]`` the one before it. ``edit`` and ``state`` tell, for the vector after a row, its symbol
    and the state before it, the place in ``edits`` and the next state."""
    before: np.ndarray
    within: np.ndarray
    edit: np.ndarray
    state: np.ndarray
    edits: list[tuple[str, str]]


@cache
def tables() -> Tables:
    vectors, rows, edits = [AT_END], [], {}
    for vector in vectors:  # grows until every vector is known
        row = []
        for symbol in range(SYMBOLS):
            costs, ways = before_row(vector, symbol)
            costs = tuple(cost - min(costs) for cost in costs)
            if costs not in vectors:
                vectors.append(costs)
            row.append((vectors.index(costs), [(edits.setdefault(way[:2], len(edits)), way[2]) for way in ways]))
        rows.append(row)
    single = np.array([[before for before, _ in row] for row in rows])
    ways = np.array([[way for _, way in row] for row in rows])
    blocks = np.arange(SYMBOLS**BLOCK)
    now = np.repeat(np.arange(len(vectors))[:, None], len(blocks), axis=1)
    within = np.empty((*now.shape, BLOCK), np.int16)
    for place in reversed(range(BLOCK)):
        within[:, :, place] = now
        now = single[now, blocks // SYMBOLS ** (BLOCK - 1 - place) % SYMBOLS]
    return Tables(now.astype(np.int16), within, ways[..., 0], ways[..., 1], list(edits))


def running(lengths: np.ndarray):
    """For each step, the runs that are longer, as places in ``lengths``."""
    order = np.argsort(-lengths, kind="stable")
    longer = len(lengths) - np.searchsorted(np.sort(lengths), np.arange(lengths.max(initial=0)), side="right")
    return (order[:n] for n in longer)


def vectors_after(symbols: np.ndarray, lengths: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The vector after each row of runs laid end to end, and the one before each run; ``end`` has those after the runs."""
    table, blocks = tables(), -(-lengths // BLOCK)
    # rows fill the last blocks of their run; absent rows fill up the first
    shift = np.cumsum(blocks * BLOCK - lengths)
    places = np.arange(len(symbols)) + np.repeat(shift, lengths)
    padded = np.full(blocks.sum() * BLOCK, ABSENT)
    padded[places] = symbols
    codes = padded.reshape(-1, BLOCK) @ SYMBOLS ** np.arange(BLOCK)[::-1]
    last, now, after = np.cumsum(blocks) - 1, np.array(end), np.empty(len(codes), np.int64)
    for step, runs in enumerate(running(blocks)):
        at = last[runs] - step
        after[at] = now[runs]
        now[runs] = table.before[now[runs], codes[at]]
    return table.within[after, codes].ravel()[places], now


def trace(symbols: np.ndarray, after: np.ndarray, lengths: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The place in ``edits`` for each row, and the state after each run; ``start`` has those before the runs."""
    table, first, now = tables(), np.cumsum(lengths) - lengths, np.array(start)
    chosen = np.empty(len(symbols), np.int64)
    for step, runs in enumerate(running(lengths)):
        at = first[runs] + step
        where = after[at], symbols[at], now[runs]
        chosen[at], now[runs] = table.edit[where], table.state[where]
    return chosen, now


#: For each state after the last row: the inserted roles that complete the conversation.
COMPLETED = ("", "ua", "a", "")
