"""Words of whole texts as 64-bit hashes, computed with array arithmetic over the UTF-8 bytes.

A word is a run of bytes other than space, tab, LF, VT, FF and CR, with A-Z in lower case unless asked otherwise. Its hash
is a polynomial in its bytes, taken modulo 2**64 from running sums over a block of texts, so that
no Python string is made for a word. Blocks hold a few MB of text, or one longer text, which bounds
the memory of a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 21
BASE = 0x9E3779B97F4A7C1B  # odd and 3 modulo 8, so that powers of it are far apart
MIX = np.uint64(0xBF58476D1CE4E5B9)
SHINGLE = np.uint64(0x94D049BB133111EB)

_codes = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
_folded = _codes.copy()
_folded[65:91] = _codes[97:123]
_blank = np.zeros(256, bool)
_blank[[32, *range(9, 14)]] = True
_powers: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE**i and BASE**-i modulo 2**64 for i up to n."""
    if not _powers or len(_powers["up"]) <= n:
        size = max(BLOCK_BYTES, n) + 1
        for name, base in (("up", BASE), ("down", pow(BASE, -1, 1 << 64))):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[name] = np.cumprod(table, dtype=np.uint64)
    return _powers["up"], _powers["down"]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads the entropy of 64-bit values over all their bits."""
    values = (values ^ (values >> np.uint64(31))) * MIX
    return values ^ (values >> np.uint64(29))


def text_buffers(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and the n + 1 offsets into them; a null text is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    return np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8), at


def blocks(offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of texts that hold up to BLOCK_BYTES together, or one text."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, "right")) - 1
        last = min(max(last, first + 1), n)
        yield first, last
        first = last


def words(column: pa.Array | pa.ChunkedArray, fold_case: bool = True) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each text the hashes of its words, and the bytes where they start and end.

    Without ``fold_case``, capitals make another word.
    """
    codes = _folded if fold_case else _codes
    data, offsets = text_buffers(column)
    for first, last in blocks(offsets):
        low, high = offsets[first], offsets[last]
        part = data[low:high]
        inner = offsets[first:last + 1] - low
        solid = np.zeros(len(part) + 2, bool)
        solid[1:-1] = ~_blank[part]
        starts, ends = solid[1:-1] & ~solid[:-2], solid[1:-1] & ~solid[2:]
        edges = inner[:-1][inner[:-1] < inner[1:]]
        starts[edges] = solid[edges + 1]
        ends[edges[1:] - 1] = solid[edges[1:]]
        starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
        up, down = _power_tables(len(part))
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(codes[part] * up[:len(part)], out=sums[1:])
        hashes = mixed((sums[ends] - sums[starts]) * down[starts])
        cuts = np.searchsorted(starts, inner)
        for i in range(last - first):
            a, b = cuts[i], cuts[i + 1]
            yield hashes[a:b], starts[a:b] - inner[i], ends[a:b] - inner[i]


def shingles(hashes: np.ndarray, k: int = 5) -> np.ndarray:
    """Hashes of all runs of k words, in order. A shorter text is one shingle; an empty one has none."""
    n = len(hashes)
    if not n:
        return hashes
    width = min(k, n)
    total = np.full(n - width + 1, width, np.uint64)
    for j in range(width):
        total = total * SHINGLE + hashes[j:n - width + 1 + j]
    return mixed(total)
