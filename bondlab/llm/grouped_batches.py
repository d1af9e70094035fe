"""Read sorted Arrow batches as whole groups."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def whole_groups(batches, keys: list[str]):
    """Tables that hold only complete groups of rows with equal ``keys``.

    The batches must come sorted by the keys.  At most one group is carried
    from batch to batch, so memory follows the largest group.
    """
    held, last = [], None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [np.asarray(batch[k]) for k in keys]
        changed = np.zeros(batch.num_rows, bool)
        for column in columns:
            changed[1:] |= column[1:] != column[:-1]
        changed[0] = last is not None and last != tuple(c[0] for c in columns)
        cuts = np.flatnonzero(changed)
        if len(cuts):
            ready = held + [batch.slice(0, cuts[-1])]
            yield pa.Table.from_batches(ready).combine_chunks()
            held = [batch.slice(cuts[-1])]
        else:
            held.append(batch)
        last = tuple(c[-1] for c in columns)
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def group_bounds(table: pa.Table, keys: list[str]) -> np.ndarray:
    """First row of every group, and the number of rows at the end."""
    changed = np.ones(table.num_rows + 1, bool)
    changed[1:-1] = False
    for key in keys:
        column = table[key].to_numpy()
        changed[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(changed)
