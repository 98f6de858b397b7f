"""Reading sorted partitions group by group with bounded memory."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def whole_groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables made of whole groups, with the rows where groups begin and the end.

    The rows must be sorted by the integer column ``key``. Only the last, possibly unfinished group of a
    batch is held back, so memory holds one batch and one group.
    """
    kept: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        if kept and kept[-1].column(key)[-1].as_py() == keys[0] == keys[-1]:
            kept.append(batch)
            continue
        cut = int(np.searchsorted(keys, keys[-1]))
        if kept and kept[-1].column(key)[-1].as_py() != keys[0] and not cut:
            yield _grouped(pa.Table.from_batches(kept), key)
            kept = [batch]
            continue
        if cut:
            yield _grouped(pa.Table.from_batches([*kept, batch.slice(0, cut)]), key)
        kept = [batch.slice(cut)]
    if kept:
        yield _grouped(pa.Table.from_batches(kept), key)


def _grouped(table: pa.Table, key: str) -> tuple[pa.Table, np.ndarray]:
    keys = table.column(key).to_numpy()
    return table, np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])
