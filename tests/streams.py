"""Helpers that replay a raw table as a sequence of files, the way a topic delivers it."""

from __future__ import annotations

import os

import pyarrow.compute as pc
import pyarrow.parquet as pq


def split_into_files(src: str, out_dir: str, order_col: str, parts: int, first: int = 0,
                     last: int | None = None) -> list[str]:
    """Sort ``src`` by ``order_col`` and write parts ``first``..``last`` as separate files with
    increasing modification times (the file stream source takes files in that order)."""
    table = pq.read_table(src)
    table = table.take(pc.sort_indices(table, sort_keys=[(order_col, "ascending")]))
    n = table.num_rows
    os.makedirs(out_dir, exist_ok=True)
    written = []
    for i in range(first, parts if last is None else last):
        lo, hi = n * i // parts, n * (i + 1) // parts
        path = os.path.join(out_dir, f"part-{i:04d}.parquet")
        pq.write_table(table.slice(lo, hi - lo), path)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))
        written.append(path)
    return written
