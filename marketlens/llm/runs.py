"""Read rows that are sorted by a key without splitting the rows of one key."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def complete_runs(batches: Iterator[pa.RecordBatch], rows: int = 1 << 18) -> Iterator[pa.Table]:
    """Gather batches sorted by their first column into tables of about ``rows`` rows that hold whole keys."""
    held: list[pa.Table] = []
    count = 0
    for batch in batches:
        held.append(pa.Table.from_batches([batch]))
        count += batch.num_rows
        if count >= rows:
            table = pa.concat_tables(held)
            keys = table.column(0).to_numpy()
            cut = int(np.searchsorted(keys, keys[-1]))
            if cut:
                yield table.slice(0, cut)
            held, count = [table.slice(cut)], 0
    if held:
        yield pa.concat_tables(held)
