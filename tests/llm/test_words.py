import re

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from tabloom.llm.hash_index import HashIndex
from tabloom.llm.words import ALPHANUMERIC, TokenisedTexts, text_slices
from tests.llm.corpus import ascii_lower, split_words

TEXT_FRAGMENTS = st.sampled_from(
    [
        "a",
        "A",
        "b",
        "é",
        "É",
        "🙂",
        "\x00",
        " ",
        " ",
        "\n",
        ",",
        "abcdefgh",
        "\x1c",
        " ",
    ]
)
TEXTS = st.lists(
    st.none() | st.lists(TEXT_FRAGMENTS, max_size=40).map("".join), max_size=6
)


@given(TEXTS)
def test_tokenisation_matches_reference_regex(texts):
    tokenised = TokenisedTexts(pa.array(texts, pa.string()), ALPHANUMERIC)
    expected = [
        re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
        for text in texts
    ]
    assert tokenised.counts.tolist() == list(map(len, expected))
    assert tokenised.strings(np.arange(len(tokenised.hashes))).to_pylist() == sum(
        expected, []
    )


@given(TEXTS, st.integers(1, 4))
def test_shingle_hashes_match_iff_shingles_are_equal(texts, width):
    hashes, offsets = TokenisedTexts(pa.array(texts, pa.string())).shingle_sets(width)
    hash_sets = [
        set(hashes[start:end].tolist()) for start, end in zip(offsets, offsets[1:])
    ]
    shingle_sets = []
    for tokens in (split_words(ascii_lower(text)) for text in texts):
        shingle_sets.append(
            {
                tuple(tokens[i : i + width])
                for i in range(max(len(tokens) - width + 1, bool(tokens)))
            }
        )
    assert [len(a & b) for a in hash_sets for b in hash_sets] == [
        len(a & b) for a in shingle_sets for b in shingle_sets
    ]


@given(TEXTS, st.integers(1, 50))
def test_slices_cover_every_text_once(texts, limit):
    assert [
        text
        for row_slice in text_slices(pa.array(texts, pa.string()), limit)
        for text in texts[row_slice]
    ] == texts


@given(st.sets(st.integers(0, 2**64 - 1)), st.lists(st.integers(0, 2**64 - 1)))
def test_lookup_finds_exactly_the_indexed_hashes(indexed_hashes, other_hashes):
    sorted_hashes = sorted(indexed_hashes)
    probes = [*other_hashes, *indexed_hashes]
    probe_positions, index_positions = HashIndex(
        np.array(sorted_hashes, np.uint64)
    ).find(np.array(probes, np.uint64))
    assert list(zip(probe_positions, index_positions)) == [
        (i, sorted_hashes.index(probe))
        for i, probe in enumerate(probes)
        if probe in indexed_hashes
    ]
