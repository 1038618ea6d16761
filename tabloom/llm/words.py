"""NumPy tokenisation, n-gram hashing and shingling for small batches of texts within a task."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19

# Lookup tables of UTF-8 word bytes: all except ASCII whitespace, or all except non-alphanumeric ASCII.
NON_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))

_HASH_BASE = 0x9E3779B97F4A7C15
_INVERSE_HASH_BASE = pow(_HASH_BASE, -1, 1 << 64)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit integers with the SplitMix64 finaliser, which is bijective."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def enumerate_lists(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given list lengths, return each flattened element's list index and its position within that list."""
    list_ids = np.repeat(np.arange(len(lengths)), lengths)
    return list_ids, np.arange(len(list_ids)) - lengths_to_offsets(lengths)[list_ids]


def sort_lists(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sort each list in place, and return a mask of the first occurrence of each value in its list."""
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[offsets] = True
    return is_first[:-1]


def text_slices(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Batch texts into slices of about ``target_bytes`` to bound a task's working memory. No text is split."""
    starts = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    boundaries = np.flatnonzero(np.diff(starts // target_bytes)) + 1
    return (
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(texts)])
        if start < end
    )


def concat_text_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return a UTF-8 buffer with a space before each text and eight spaces of padding, and the separator offsets."""
    encoded = texts.fill_null("").cast(pa.large_binary())
    return b" ".join([b"", *encoded.to_pylist(), b" " * 7]), lengths_to_offsets(
        pc.binary_length(encoded).to_numpy() + 1
    )


class TokenisedTexts:
    """A batch of texts split into ASCII-lowercased words, indexed consecutively across the batch.

    Text ``t`` has ``counts[t]`` words, starting at index ``offsets[t]``. Word ``w`` is ``raw[starts[w]:ends[w]]``.
    """

    def __init__(self, texts: pa.Array, word_bytes: bytes = NON_SPACE) -> None:
        self.raw, text_offsets = concat_text_bytes(texts)
        is_word_byte = np.frombuffer(self.raw.translate(word_bytes), bool)
        self._edges = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self._lowered = self.raw.lower()
        self.starts, self.ends = self._edges[0::2], self._edges[1::2]
        self.offsets = np.searchsorted(self.starts, text_offsets)
        self.counts = np.diff(self.offsets)
        self.hashes = self._hash_words(self.ends - self.starts)

    def _hash_words(self, lengths: np.ndarray) -> np.ndarray:
        """Hash words in 8-byte chunks. Most words fit in a single chunk."""
        chunks = np.ndarray(len(self._lowered) - 7, "<u8", self._lowered, strides=(1,))

        def hash_chunks(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            remaining = remaining.view(np.uint64)
            return splitmix64(
                splitmix64(chunks[starts] << (64 - 8 * np.minimum(remaining, 8)))
                + remaining
            )

        hashes = hash_chunks(self.starts, lengths)
        long_word_ids = np.flatnonzero(lengths > 8)
        list_ids, chunk_ids = enumerate_lists((lengths[long_word_ids] - 1) // 8)
        word_ids = long_word_ids[list_ids]
        byte_offsets = 8 * (chunk_ids + 1)
        np.add.at(
            hashes,
            word_ids,
            hash_chunks(
                self.starts[word_ids] + byte_offsets, lengths[word_ids] - byte_offsets
            ),
        )
        return hashes

    def stem_hashes(self, stem_bytes: int) -> np.ndarray:
        """Hash the first ``stem_bytes`` bytes of each word, approximating a stem shared by its inflected forms."""
        return self._hash_words(np.minimum(self.ends - self.starts, stem_bytes))

    def strings(self, word_ids: np.ndarray) -> pa.Array:
        """Return the words at the given indices."""
        buffers = [
            None,
            pa.py_buffer(np.append(self._edges, len(self._lowered))),
            pa.py_buffer(self._lowered),
        ]
        words_and_separators = pa.Array.from_buffers(
            pa.large_string(), len(self._edges), buffers
        )
        return words_and_separators.take(2 * word_ids).cast(pa.string())

    def run_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a polynomial rolling hash of each word span ``[start, end)`` using prefix sums."""
        size = len(self.hashes)
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(
            self.hashes * np.cumprod(np.full(size, _HASH_BASE, np.uint64)), out=sums[1:]
        )
        return splitmix64(
            (sums[ends] - sums[starts])
            * np.cumprod(np.full(size, _INVERSE_HASH_BASE, np.uint64))[starts]
        )

    def runs(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of every n-gram of exactly ``width`` words."""
        text_ids, positions = enumerate_lists(np.maximum(self.counts - width + 1, 0))
        return text_ids, self.offsets[text_ids] + positions

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, start and end of each ``width``-word shingle. Shorter non-empty texts yield one."""
        text_ids, positions = enumerate_lists(
            np.maximum(self.counts - width + 1, self.counts > 0)
        )
        starts = self.offsets[text_ids] + positions
        return text_ids, starts, np.minimum(starts + width, self.offsets[1:][text_ids])

    def shingle_sets(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, deduplicated shingle hashes as a flat array, with per-text offsets."""
        text_ids, starts, ends = self.shingles(width)
        hashes = self.run_hashes(starts, ends)
        boundaries = np.arange(len(self.counts) + 1)
        is_first = sort_lists(hashes, np.searchsorted(text_ids, boundaries))
        return hashes[is_first], np.searchsorted(text_ids[is_first], boundaries)
