"""Tests for suffix arrays and substring deduplication against brute-force references."""

import re
from os.path import commonprefix
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from offerscore.llm import substring_dedup
from offerscore.llm.kernels.suffixes import permuted_lcp_array, suffix_array
from offerscore.llm.substring_dedup import remove_duplicate_substrings
from tests.llm.corpus import documents, edge_case_rows, generate_text
from tests.support import assert_rows

BYTE_FRAGMENTS = st.sampled_from(
    [b"\x00", b"a", b"b", b"ab", b"\xff", b"abracadabra" * 3]
)


@settings(max_examples=300, deadline=None)
@given(st.lists(BYTE_FRAGMENTS, min_size=1, max_size=60).map(b"".join))
def test_suffix_and_lcp_arrays_match_reference(text):
    data = np.frombuffer(text, np.uint8)
    suffix_starts = suffix_array(data)
    suffixes = [text[start:] for start in suffix_starts]
    assert suffixes == sorted(text[start:] for start in range(len(text)))
    expected_lcp = [len(commonprefix(pair)) for pair in zip([b"", *suffixes], suffixes)]
    assert list(permuted_lcp_array(data, suffix_starts)[suffix_starts]) == expected_lcp


def expected_deduplicated_rows(rows, length):
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                duplicate_mask[start : start + length] = b"x" * length
            seen.add(data[start : start + length])
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"x+", duplicate_mask)
        ]
        deduplicated = bytes(
            byte
            for byte, is_duplicate in zip(data, duplicate_mask, strict=True)
            if not is_duplicate
        )
        results[doc_id, text] = (doc_id, len(data), spans, deduplicated)
    return [results[row] for row in rows]


def make_overlapping_texts(count: int) -> list[tuple]:
    """Generate documents that mix random words with excerpts from a shared source text."""
    rng = Random(0)
    source = generate_text(3000, seed=4)

    def make_segment(seed: int) -> str:
        start = rng.randrange(len(source))
        return source[start : start + rng.choice([20, 90, 100, 400])] + generate_text(
            seed % 9, seed
        )

    return [
        (100 + doc_index, "".join(make_segment(4 * doc_index + i) for i in range(4)))
        for doc_index in range(count)
    ]


@pytest.mark.parametrize("length", [100, 7])
def test_edge_cases_and_overlapping_texts_match_reference(spark, length):
    rows = edge_case_rows() + make_overlapping_texts(80)
    assert_rows(
        remove_duplicate_substrings(documents(spark, rows), length),
        expected_deduplicated_rows(rows, length),
    )


def test_matches_require_full_window_within_one_document(spark):
    text = "".join(f"{number:03} " for number in range(60))
    rows = [
        (1, text[:60]),
        (2, text[60:120]),
        (3, text),
        (4, text[:99]),
        (5, f"<{text[:100]}>"),
    ]
    expected = [(doc_id, text.encode()) for doc_id, text in rows[:4]] + [(5, b"<>")]
    assert_rows(
        remove_duplicate_substrings(documents(spark, rows)).select("doc_id", "kept"),
        expected,
    )


def test_high_frequency_passage_is_split_and_deduplicated_in_multiple_passes(
    spark, monkeypatch
):
    monkeypatch.setattr(substring_dedup, "PART_PASSAGES", 40)
    search_calls = []
    original_search = substring_dedup._search
    monkeypatch.setattr(
        substring_dedup,
        "_search",
        lambda *args: search_calls.append(1) or original_search(*args),
    )
    rows = [
        (
            doc_id,
            f"{generate_text(8, doc_id)} {generate_text(30)} {generate_text(8, -doc_id - 7)}",
        )
        for doc_id in range(300)
    ]
    assert_rows(
        remove_duplicate_substrings(documents(spark, rows)),
        expected_deduplicated_rows(rows, 100),
    )
    assert len(search_calls) > 1


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "short")]])
def test_empty_or_short_input(spark, rows):
    assert_rows(
        remove_duplicate_substrings(documents(spark, rows)),
        expected_deduplicated_rows(rows, 100),
    )
