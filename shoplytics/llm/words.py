"""Text in Arrow batches: bounded chunks, words as numbers, and cached token ids."""

from __future__ import annotations

import ctypes
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 8 << 20


def give_back_memory() -> None:
    """Return freed memory to the system, which a worker would hold while it waits and while other steps run."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only the GNU C library has it
    if trim:
        trim(0)


def chunks(batches: Iterator[pa.RecordBatch], column: str = "text", max_bytes: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``max_bytes`` of text, one whole row at least.

    Bounds what one step holds in memory, however long the texts of a batch are. What the steps
    before have freed goes back to the system with each chunk and at the end.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        size = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False))
        at = 0
        while at < batch.num_rows:
            done = size[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(size, done + max_bytes, side="right")))
            yield batch.slice(at, end - at)
            at = end
            give_back_memory()


def flat(lists: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """The values of a list array without nulls, and where each list starts and ends among them."""
    offsets = lists.offsets.to_numpy().astype(np.int64)
    return lists.values.slice(offsets[0], offsets[-1] - offsets[0]), offsets - offsets[0]


class Words:
    """The words of a column of texts, split at ASCII white space.

    ``codes`` numbers the words in order, ``distinct`` has each number's word, and text
    ``i`` holds the words ``offsets[i]`` to ``offsets[i + 1]``. A null text has none.
    """

    def __init__(self, texts: pa.Array):
        values, offsets = flat(pc.ascii_split_whitespace(pc.fill_null(texts, "")))
        coded = values.dictionary_encode()
        codes = coded.indices.to_numpy(zero_copy_only=False)
        self.distinct = coded.dictionary
        real = (pc.binary_length(self.distinct).to_numpy(zero_copy_only=False) > 0)[codes] if len(codes) else codes > 0
        self.codes = codes[real]
        self.offsets = np.concatenate([[0], np.cumsum(real)])[offsets]

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owner(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)

    def hashed(self, digest: Callable[[bytes], int], dtype=np.uint64) -> np.ndarray:
        """For each word, ``digest`` of its UTF-8 bytes, computed once per distinct word."""
        known = np.fromiter(map(digest, self.distinct.cast(pa.binary()).to_pylist()), dtype, len(self.distinct))
        return known[self.codes]


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between consecutive offsets; 0 for an empty stretch."""
    total = np.concatenate([np.zeros(1, values.dtype if values.dtype.kind == "f" else np.int64), np.cumsum(values)])
    return total[offsets[1:]] - total[offsets[:-1]]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly over their range, one to one."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


class TokenTable:
    """Token ids by piece of text; each distinct piece is encoded once while it stays in the table.

    The table is emptied once it holds ``max_ids`` ids, which bounds its memory and changes no result.
    """

    def __init__(self, encode: Callable[[str], list[int]], max_ids: int = 4_000_000):
        self._encode, self._max = encode, max_ids
        self.clear()

    def clear(self) -> None:
        self._rows: dict[str, int] = {}
        self._ids, self._ends = array("I"), array("q", [0])

    def encode(self, codes: np.ndarray, distinct: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the pieces ``distinct[codes]``, one after the other, and how many each piece gives."""
        if len(self._ids) > self._max:
            self.clear()
        rows, known = np.empty(len(distinct), np.int64), self._rows
        for i, piece in enumerate(distinct):
            row = known.get(piece)
            if row is None:
                row = known[piece] = len(self._ends) - 1
                self._ids.extend(self._encode(piece))
                self._ends.append(len(self._ids))
            rows[i] = row
        ids, ends = np.array(self._ids, np.uint32), np.array(self._ends, np.int64)
        starts, lengths = ends[rows][codes], (ends[rows + 1] - ends[rows])[codes]
        shift = starts - (np.cumsum(lengths) - lengths)
        return ids[np.repeat(shift, lengths) + np.arange(lengths.sum())], lengths
