"""Text batches as flat NumPy arrays, for vectorized processing on executors."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfscope.llm.corpus import text_or_empty

WHITESPACE = b" \t\n\x0b\x0c\r"

# Texts are processed in slices of about this size to bound the memory used by temporary arrays.
SLICE_BYTES = 2**20


def build_byte_mask(byte_values: Iterable[int]) -> np.ndarray:
    """Return a 256-entry boolean lookup table that is true for the given byte values."""
    table = np.zeros(256, dtype=bool)
    table[list(byte_values)] = True
    return table


IS_WORD_BYTE = ~build_byte_mask(WHITESPACE)


@dataclass(frozen=True)
class WordBatch:
    """Dictionary-encoded words of a batch. Text ``i`` has ``ids[offsets[i]:offsets[i + 1]]``."""

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        distinct_words = self.vocabulary.to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, distinct_words), np.uint64)[
            self.ids
        ]


@dataclass(frozen=True)
class TextBatch:
    """Concatenated bytes of a batch of texts. Text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_arrow(cls, column: pa.Array) -> TextBatch:
        """Create a view of a string or binary column, treating nulls as empty texts."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        data = np.frombuffer(data or b"", np.uint8)
        return cls(data[offsets[0] : offsets[-1]], offsets - offsets[0])

    @classmethod
    def lower_cased(cls, column: pa.Array) -> TextBatch:
        """Create a batch by lowercasing a string column."""
        return cls.from_arrow(pc.utf8_lower(column))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def to_arrow(self) -> pa.Array:
        """Return the texts as an Arrow binary array."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def looked_up(self, table: np.ndarray) -> np.ndarray:
        """Map each byte through a lookup table of 256 one-byte values."""
        return np.frombuffer(
            self.data.tobytes().translate(table.tobytes()), table.dtype
        )

    def split(
        self, split_mask: np.ndarray, keep_mask: np.ndarray | None = None
    ) -> WordBatch:
        """Split the texts into tokens before each byte flagged in ``split_mask``.

        If ``keep_mask`` is given, keep only the tokens whose first byte is flagged in it.
        """
        split_mask = np.append(split_mask, True)
        split_mask[self.offsets] = True
        boundaries = np.flatnonzero(split_mask)
        tokens = TextBatch(self.data, boundaries).to_arrow()
        starts = boundaries[:-1]
        if keep_mask is not None:
            tokens = tokens.filter(keep_mask[starts])
            starts = starts[keep_mask[starts]]
        encoded = tokens.dictionary_encode()
        return WordBatch(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            starts.searchsorted(self.offsets),
        )

    def words(self, class_table: np.ndarray = IS_WORD_BYTE) -> WordBatch:
        """Tokenize the texts into runs of bytes of the same class.

        ``class_table`` maps each byte value to a class, with 0 marking separators.
        """
        byte_classes = self.looked_up(class_table)
        return self.split(is_run_start(byte_classes), byte_classes != 0)


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask of the first value and each value that differs from its predecessor."""
    mask = np.ones(len(values), dtype=bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def sorted_unique(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    values = np.sort(values)
    return values[is_run_start(values)]


def combine_hashes(arrays: Iterable[np.ndarray]) -> np.ndarray:
    """Combine equal-length arrays element-wise into well-mixed, order-dependent 64-bit hashes."""
    state = np.uint64(0)
    for array in arrays:
        state = (state + array.astype(np.uint64, copy=False)) * np.uint64(
            0x9E3779B97F4A7C15
        )
        state ^= state >> np.uint64(32)
    return state


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Return the combined hash of each sliding window of ``n`` consecutive hashes."""
    count = max(len(hashes) - n + 1, 0)
    return combine_hashes(hashes[shift : shift + count] for shift in range(n))


def shingle_sets(column: pa.Array, width: int) -> list[np.ndarray]:
    """Return the distinct shingle hashes of each text in ascending order."""
    words = TextBatch.lower_cased(column).words()
    hashes = words.hashes()
    shingles = ngram_hashes(hashes, width)
    return [
        (
            sorted_unique(shingles[start : end - width + 1])
            if end - start >= width
            else ngram_hashes(hashes[start:end], max(end - start, 1))
        )
        for start, end in pairwise(words.offsets.tolist())
    ]


def slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices of at most ``max_bytes`` of text. A larger text gets its own slice."""
    offsets = TextBatch.from_arrow(column).offsets
    start = 0
    while start < len(column):
        stop = max(
            start + 1,
            int(offsets.searchsorted(offsets[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def map_texts(func: Callable[[pa.Array], pa.Array], result_type: str) -> Column:
    """Apply ``func`` to the ``text`` column as an Arrow UDF, one slice of rows at a time.

    Nulls are converted to empty strings and invalid UTF-8 is replaced before ``func`` is called.
    """

    @F.arrow_udf(result_type)
    def apply_by_slice(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(texts[row_slice]) for row_slice in slices(texts)])

    return apply_by_slice(F.make_valid_utf8(text_or_empty()))
