"""Feature extraction for the quality model: text statistics for labelling functions and hashed tokens for scoring."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tabloom.llm.words import TokenisedTexts, splitmix64, sort_lists

SIGNALS = (
    "n_words",
    "symbol_share",
    "capital_share",
    "letterless_share",
    "plain_share",
    "short_share",
    "shouted_share",
    "distinct_share",
    "top_word_share",
    "repeated_pair_share",
    "repeated_triple_share",
)

# Common prose punctuation. Other ASCII punctuation counts as symbols, and non-ASCII bytes count as lowercase letters.
_PUNCTUATION = b".,;:?!'\"()-"
_SMALL, _CAPITAL, _DIGIT, _MARK, _SYMBOL = range(5)
_COUNT_BITS = 12


def _encode_byte_counts(byte: int) -> int:
    """Return the byte's increment to a bit-packed counter with one field per character class."""
    character = bytes([byte])
    matches = (
        byte > 127 or character.islower(),
        character.isupper(),
        character.isdigit(),
        character in _PUNCTUATION,
    )
    return 0 if character.isspace() else 1 << _COUNT_BITS * (*matches, True).index(True)


_BYTE_COUNT_TABLE = np.array(
    [_encode_byte_counts(byte) for byte in range(256)], np.uint64
)


class TextSignals:
    """A batch of whitespace-tokenised texts, with per-word byte counts for each character class."""

    def __init__(self, texts: pa.Array) -> None:
        self.words = TokenisedTexts(texts)
        self.rows = np.repeat(np.arange(len(texts)), self.words.counts)
        self.kinds = self._count_kinds()

    def _count_kinds(self) -> np.ndarray:
        """Count character classes with one bit-packed sum per word, recounting the rare words that could overflow."""
        starts, ends = self.words.starts, self.words.ends
        shifts = _COUNT_BITS * np.arange(_SYMBOL + 1, dtype=np.uint64)[:, None]
        increments = np.take(_BYTE_COUNT_TABLE, np.frombuffer(self.words.raw, np.uint8))
        class_counts = (np.add.reduceat(increments, starts) >> shifts) & (
            (1 << _COUNT_BITS) - 1
        )
        for i in np.flatnonzero((ends - starts) >> _COUNT_BITS):
            class_counts[:, i] = np.count_nonzero(
                increments[starts[i] : ends[i]] == 1 << shifts, axis=1
            )
        return class_counts.view(np.int64)

    def shares(self) -> pa.RecordBatch:
        """Return the ``SIGNALS`` for each text. Ratios with a zero denominator are 0."""
        lower, upper, _, punct, symbol = self.kinds
        letters = lower + upper
        lengths = self.words.ends - self.words.starts
        n_words = self.words.counts
        row_ids, frequencies = self._multiplicities(1)
        max_frequency = np.zeros(len(n_words), np.int64)
        np.maximum.at(max_frequency, row_ids, frequencies)

        def sum_per_text(per_word: np.ndarray) -> np.ndarray:
            return np.diff(
                np.concatenate([[0], np.cumsum(per_word)])[self.words.offsets]
            )

        def count_repeated_ngrams(width: int) -> np.ndarray:
            row_ids, frequencies = self._multiplicities(width)
            return np.bincount(row_ids, frequencies - 1, len(n_words))

        ratios = [
            (n_words, 1),
            (sum_per_text(symbol), sum_per_text(lengths)),
            (sum_per_text(upper), sum_per_text(letters)),
            (sum_per_text(letters == 0), n_words),
            (
                sum_per_text(
                    (letters > 0)
                    & (upper <= 1)
                    & (lengths - letters <= np.minimum(punct, 2))
                ),
                n_words,
            ),
            (sum_per_text((letters > 0) & (lengths <= 3)), n_words),
            (sum_per_text((upper > 1) & (upper >= lower)), n_words),
            (np.bincount(row_ids, minlength=len(n_words)), n_words),
            (max_frequency, n_words),
            (count_repeated_ngrams(2), n_words),
            (count_repeated_ngrams(3), n_words),
        ]
        return pa.record_batch(
            [num / np.maximum(denom, 1) for num, denom in ratios], list(SIGNALS)
        )

    def tokens(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray | int]]:
        """Yield (row indices, hashes, counts) for words, word shapes, and bucketed unigram and trigram frequencies."""
        yield self.rows, self.words.hashes, 1
        count_caps = np.array([[4], [3], [2], [3], [3]])
        shapes = (
            np.minimum(self.kinds, count_caps)
            << 4 * np.arange(len(count_caps))[:, None]
        ).sum(axis=0)
        yield self.rows, splitmix64(shapes.view(np.uint64)), 1
        for width in (1, 3):
            row_ids, frequencies = self._multiplicities(width)
            if width == 1:
                buckets = np.log2(
                    1 + 16 * (frequencies - 1) / self.words.counts[row_ids]
                )
            else:
                buckets = np.minimum(np.log2(frequencies), 3)
            yield row_ids, splitmix64(
                buckets.astype(np.uint64) + (width << 32)
            ), frequencies

    def _multiplicities(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and frequency of each text's distinct n-grams of ``width`` words."""
        row_ids, starts = self.words.runs(width)
        hashes = self.words.hashes[starts]
        for offset in range(1, width):
            hashes = splitmix64(hashes) + self.words.hashes[starts + offset]
        first_idx = np.flatnonzero(
            sort_lists(
                hashes, np.searchsorted(row_ids, np.arange(len(self.words.counts) + 1))
            )
        )
        return row_ids[first_idx], np.diff(first_idx, append=len(hashes))
