"""Reading sorted rows in a task so that no group is torn apart."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa


def whole_groups(batches: Iterator[pa.RecordBatch], rows: int = 1 << 18) -> Iterator[pa.Table]:
    """Tables of about ``rows`` rows or more that end where the first column's value changes.

    Rows of equal first column must follow each other.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        if sum(b.num_rows for b in held) < rows:
            continue
        keys, last = batch.column(0), batch.column(0)[batch.num_rows - 1]
        whole = batch.num_rows
        while whole and keys[whole - 1] == last:
            whole -= 1
        if whole:  # else the last group goes on through the whole batch
            yield pa.Table.from_batches([*held[:-1], batch.slice(0, whole)])
            held = [batch.slice(whole)]
    if held:
        yield pa.Table.from_batches(held)
