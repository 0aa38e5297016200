"""Reading groups of rows from sorted partitions."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def group_starts(table: pa.Table, keys: list[str]) -> np.ndarray:
    """Positions at which a row's keys differ from the row before; 0 is not among them."""
    differs = np.zeros(max(len(table) - 1, 0), bool)
    for key in keys:
        values = table[key].to_numpy()
        differs |= values[1:] != values[:-1]
    return np.flatnonzero(differs) + 1


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The rows of ``batches``, sorted by integer ``keys``, cut only between groups of equal keys."""
    held: list[pa.Table] = []
    for batch in batches:
        table = pa.Table.from_batches([batch])
        if not len(table):
            continue
        if held and any(held[-1][k][-1] != table[k][0] for k in keys):
            yield pa.concat_tables(held)
            held = []
        starts = group_starts(table, keys)
        if len(starts):
            yield pa.concat_tables([*held, table[:starts[-1]]])
            held = []
            table = table[starts[-1]:]
        held.append(table)
    if held:
        yield pa.concat_tables(held)
