"""Arrow string and list arrays as flat numpy arrays, processed in blocks of a target byte size."""

from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, pairwise
from typing import Self

import numpy as np
import pyarrow as pa

Batches = Iterator[pa.RecordBatch]

# Spark batches by row count regardless of row size, so tasks re-split into blocks of this size.
BLOCK_BYTES = 2 * 2**20


@dataclass(frozen=True)
class Ragged:
    """An array of variable-length rows: row ``i`` is ``values[bounds[i] : bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_lengths(
        cls, values: np.ndarray, lengths: Sequence[int] | np.ndarray
    ) -> Self:
        """Build a ragged array from flat values and row lengths."""
        return cls(values, prefix_sums(np.asarray(lengths, np.int64)))

    @classmethod
    def of_rows(cls, rows: Sequence[Collection[int]], dtype: type) -> Self:
        """Build a ragged array from Python collections of integers."""
        return cls.of_lengths(
            np.fromiter(chain.from_iterable(rows), dtype), list(map(len, rows))
        )

    @classmethod
    def of_texts(cls, texts: pa.Array) -> Self:
        """Build a ragged array of UTF-8 bytes from Arrow strings. Nulls become empty rows."""
        texts = (texts.fill_null("") if texts.null_count else texts).cast(
            pa.large_binary()
        )
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (self.values[start:end] for start, end in pairwise(self.bounds.tolist()))

    def __getitem__(self, rows: slice) -> Self:
        bounds = self.bounds[rows.start : rows.stop + 1]
        return Ragged(self.values[bounds[0] : bounds[-1]], bounds - bounds[0])

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.bounds)

    def row_numbers(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def sums(self) -> np.ndarray:
        """Return the sum of each row."""
        return np.diff(prefix_sums(self.values)[self.bounds])

    def take(self, rows: np.ndarray) -> Self:
        """Select rows by index, in the given order."""
        starts = self.bounds[rows]
        return gather(self.values, starts, self.bounds[rows + 1] - starts)

    def distinct_within_rows(self) -> Self:
        """Return each row's distinct values in ascending order."""
        sorted_rows = Ragged(self.values.copy(), self.bounds)
        for row in sorted_rows:
            row.sort()
        is_run_start = np.zeros(len(self.values) + 1, bool)
        is_run_start[run_bounds(sorted_rows.values)] = is_run_start[self.bounds] = True
        run_starts = np.flatnonzero(is_run_start[:-1])
        return Ragged(
            sorted_rows.values[run_starts], np.searchsorted(run_starts, self.bounds)
        )

    def followed_by(self, *others: Self) -> Self:
        """Concatenate this array's rows with the rows of ``others``."""
        values = [self.values]
        bounds = [self.bounds]
        offset = len(self.values)
        for other in others:
            values.append(other.values)
            bounds.append(other.bounds[1:] + offset)
            offset += len(other.values)
        return Ragged(np.concatenate(values), np.concatenate(bounds))

    def to_lists(self) -> pa.Array:
        """Convert to an Arrow list array with one list per row."""
        return pa.ListArray.from_arrays(pa.array(self.bounds, pa.int32()), self.values)

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array of each row's raw in-memory bytes."""
        offsets = pa.array(self.bounds * self.values.itemsize, pa.int32()).buffers()[1]
        data = pa.py_buffer(np.ascontiguousarray(self.values))
        return pa.Array.from_buffers(pa.binary(), len(self), [None, offsets, data])

    def to_texts(self) -> pa.Array:
        """Convert rows of UTF-8 bytes to an Arrow string array."""
        return self.to_binary().view(pa.string())


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Return the exclusive prefix sums, followed by the total."""
    sums = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=sums[1:])
    return sums


def ranges(starts: np.ndarray, lengths: np.ndarray) -> Ragged:
    """Return one row ``range(start, start + length)`` for each start and length."""
    bounds = prefix_sums(lengths)
    indices = np.repeat(starts - bounds[:-1], lengths)
    indices += np.arange(bounds[-1])
    return Ragged(indices, bounds)


def gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> Ragged:
    """Return one row ``values[start : start + length]`` for each start and length."""
    indices = ranges(starts, lengths)
    return Ragged(values.take(indices.values), indices.bounds)


def span_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a boolean mask of length ``size`` that is true inside any of the half-open spans."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by ``len(values)``."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def balanced_slices(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split rows into contiguous slices that each fit in ``limit``, excluding their last row."""
    bounds = run_bounds(prefix_sums(sizes)[:-1] // limit)
    return [slice(start, end) for start, end in pairwise(bounds.tolist())]


def text_blocks(
    texts: pa.Array, limit: int = BLOCK_BYTES
) -> Iterator[tuple[slice, Ragged]]:
    """Yield (row slice, texts) blocks of about ``limit`` bytes, without splitting any text."""
    all_texts = Ragged.of_texts(texts)
    return (
        (rows, all_texts[rows]) for rows in balanced_slices(all_texts.lengths, limit)
    )


def column_blocks(
    batches: Iterator[pa.Array], limit: int = BLOCK_BYTES
) -> Iterator[Ragged]:
    """Yield a task's texts in blocks of about ``limit`` bytes, without splitting any text."""
    yield from (texts for batch in batches for _, texts in text_blocks(batch, limit))
    _release_memory()


def row_blocks(
    batches: Batches, limit: int = BLOCK_BYTES
) -> Iterator[tuple[pa.RecordBatch, Ragged]]:
    """Yield (record batch, texts) blocks with about ``limit`` bytes in the ``text`` column."""
    for batch in batches:
        yield from (
            (batch[rows], texts) for rows, texts in text_blocks(batch["text"], limit)
        )
    _release_memory()


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length columns into an Arrow struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _release_memory() -> None:
    """Release freed memory to the OS so that an idle worker does not retain it."""
    pa.default_memory_pool().release_unused()
    # This trims the C heap, which numpy and the tokenizers also use.
    pa.system_memory_pool().release_unused()
