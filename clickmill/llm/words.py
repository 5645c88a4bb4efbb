"""Split Arrow batches of text into words on the executors, without a Python object per word."""

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text a task processes at a time, which bounds its Python worker's memory usage.
SLICE_BYTES = 4 << 20

ASCII_LOWER = bytes.maketrans(
    string.ascii_uppercase.encode(), string.ascii_lowercase.encode()
)


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words. Text ``i`` is ``vocabulary[codes[starts[i]:starts[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    starts: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.starts)

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each given position in ``codes``."""
        return np.searchsorted(self.starts, positions, side="right") - 1

    def places_of(self, vocabulary_mask: np.ndarray) -> np.ndarray:
        """Return the positions of the words selected by a boolean mask over the vocabulary."""
        return np.flatnonzero(vocabulary_mask[self.codes])

    def count_per_text(self, positions: np.ndarray) -> np.ndarray:
        """Count the positions that fall in each text. ``positions`` must be sorted ascending."""
        return np.diff(np.searchsorted(positions, self.starts))


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about ``target_bytes`` of ``text`` each."""
    for batch in batches:
        if not len(batch):
            continue
        lengths = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        boundaries = find_run_boundaries(
            lengths_to_offsets(lengths)[:-1] // target_bytes
        )
        for start, end in zip(boundaries, boundaries[1:]):
            yield batch[start:end]


def texts_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' concatenated bytes and boundary offsets. Nulls are treated as empty."""
    texts = texts.fill_null("").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def bytes_to_texts(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build a string array from bytes and offsets; the inverse of ``texts_to_bytes``."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def pack_uint32(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the values between consecutive offsets as little-endian unsigned 32-bit integers."""
    buffers = (4 * offsets).astype(np.int32), values.astype("<u4", copy=False)
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, *map(pa.py_buffer, buffers)]
    )


def split_words(texts: pa.Array, translation: bytes | None = None) -> TokenizedTexts:
    """Map each byte through the ``translation`` table, then split on ASCII whitespace."""
    data, offsets = texts_to_bytes(texts)
    tokens = pc.ascii_split_whitespace(
        bytes_to_texts(data.tobytes().translate(translation), offsets)
    )
    encoded = tokens.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    starts = tokens.offsets.to_numpy().astype(np.int64)
    # Drop the empty tokens produced by leading or trailing whitespace.
    empty_positions = np.flatnonzero(codes == encoded.dictionary.index("").as_py())
    return TokenizedTexts(
        encoded.dictionary,
        np.delete(codes, empty_positions),
        starts - np.searchsorted(empty_positions, starts),
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive run lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_run_boundaries(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. For integers, sorting is much faster than ``np.unique``."""
    sorted_values = np.sort(values)
    return sorted_values[find_run_boundaries(sorted_values)[:-1]]


def look_up(sorted_keys: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return the index of each query in the ascending ``sorted_keys``, or -1 if it is missing."""
    if not len(sorted_keys):
        return np.full(queries.shape, -1)
    indices = np.minimum(np.searchsorted(sorted_keys, queries), len(sorted_keys) - 1)
    return np.where(sorted_keys[indices] == queries, indices, -1)
