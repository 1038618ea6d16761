"""Fast membership tests and index lookups against a fixed list of 64-bit hashes, for use inside tasks."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or

BITS_PER_HASH = 256
MAX_FILTER_WORDS = 1 << 21


@dataclass(frozen=True)
class BloomFilter:
    """A broadcast Bloom filter that sets three bits of one word per hash. Its size is capped at 16 MB."""

    words: Broadcast[np.ndarray]

    @classmethod
    def of(cls, hashes: DataFrame) -> BloomFilter:
        """Build a filter on the executors from a materialised, single-column DataFrame of hashes."""
        n_words = min(
            MAX_FILTER_WORDS, 1 << (hashes.count() * BITS_PER_HASH // 64).bit_length()
        )
        bits = " | ".join(
            f"shiftleft(1L, int(shiftright(hash, {shift}) & 63))"
            for shift in (0, 6, 12)
        )
        masks = hashes.toDF("hash").selectExpr(
            f"shiftright(hash, 18) & {n_words - 1} AS word", f"{bits} AS bits"
        )
        nonzero_words = (
            masks.groupBy("word").agg(bit_or("bits").alias("bits")).toArrow()
        )
        words = np.zeros(n_words, np.uint64)
        words[nonzero_words["word"].to_numpy()] = (
            nonzero_words["bits"].to_numpy().view(np.uint64)
        )
        return cls(hashes.sparkSession.sparkContext.broadcast(words))

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of hashes that pass the filter. The result may include false positives."""
        words = self.words.value[(hashes >> 18) & (len(self.words.value) - 1)]
        indices = np.flatnonzero(words)
        for shift in (0, 6, 12):
            indices = indices[
                (words[indices] >> ((hashes[indices] >> shift) & 63)) & 1 == 1
            ]
        return indices


class HashIndex:
    """An index over sorted hashes. A lookup table of their leading bits avoids the binary search for most misses."""

    def __init__(self, sorted_hashes: np.ndarray) -> None:
        self._ordered = sorted_hashes
        self._shift = 64 - (len(sorted_hashes).bit_length() + 4)
        self._occupied = np.zeros(1 << 64 - self._shift, bool)
        self._occupied[sorted_hashes >> self._shift] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the matches in ``hashes`` and their positions in the sorted array."""
        indices = np.flatnonzero(self._occupied[hashes >> self._shift])
        positions = np.minimum(
            np.searchsorted(self._ordered, hashes[indices]), len(self._ordered) - 1
        )
        is_match = self._ordered[positions] == hashes[indices]
        return indices[is_match], positions[is_match]
