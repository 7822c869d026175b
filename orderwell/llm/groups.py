"""Run through the groups of a sorted partition, without a task or a call for each group."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def runs(batches: Iterator[pa.RecordBatch], key: str, least: int = 1) -> Iterator[pa.Table]:
    """Tables of whole groups: consecutive rows that share ``key``, which isn't NULL.

    With ``least`` over 1, groups are taken together until they have so many rows.
    """
    held: list[pa.RecordBatch] = []
    rows = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        names = batch[key]
        # Where the batch's last group starts; that group may go on in the next batch.
        last = pc.index(names, names[-1]).as_py()
        ended = last > 0 or bool(held) and held[-1][key][-1] != names[0]
        if ended and rows + last >= least:
            yield pa.Table.from_batches([*held, batch.slice(0, last)])
            held, rows, batch = [], 0, batch.slice(last)
        held.append(batch)
        rows += batch.num_rows
    if held:
        yield pa.Table.from_batches(held)


def bounds(table: pa.Table, key: str) -> np.ndarray:
    """Where each group of a sorted table starts, and the end."""
    codes = table[key].combine_chunks().dictionary_encode().indices.to_numpy(zero_copy_only=False)
    return np.concatenate([[0], np.flatnonzero(np.diff(codes)) + 1, [len(codes)]])
