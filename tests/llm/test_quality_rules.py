"""Tests for the quality rules against a naive n-gram counting reference."""

from collections import Counter

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from offerscore.llm.kernels.repetition import repetition_counts
from offerscore.llm.kernels.text import Texts
from offerscore.llm.quality_rules import drop_low_quality, evaluate_quality_rules
from tests.llm.corpus import documents, edge_case_rows, generate_text, split_words
from tests.support import assert_rows


def expected_quality_counts(text: str | None, ngram_sizes=(5, 7, 10)) -> dict[str, int]:
    words = split_words(text)

    def duplicate_positions(size: int) -> set[int]:
        ngrams = [tuple(words[i : i + size]) for i in range(len(words) - size + 1)]
        counts = Counter(ngrams)
        starts = [i for i, ngram in enumerate(ngrams) if counts[ngram] > 1]
        return {start + offset for start in starts for offset in range(size)}

    line_counts = Counter(
        line for line in (text or "").split("\n") if split_words(line)
    )
    duplicate_lines = list((line_counts - Counter(set(line_counts))).elements())
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_dup_lines": len(duplicate_lines),
        "n_repeat_words": len(duplicate_positions(3)),
        "dup_line_chars": sum(
            len(word) for line in duplicate_lines for word in split_words(line)
        ),
        **{
            f"dup_{n}gram_chars": sum(len(words[i]) for i in duplicate_positions(n))
            for n in ngram_sizes
        },
    }


TEXT_FRAGMENTS = st.sampled_from(
    ["a ", "A ", "é#", "\x00", "\n", "\r\n", " ", "longer_than_16_bytes"]
)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.none() | st.lists(TEXT_FRAGMENTS, max_size=40).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_repetition_counts_match_reference(texts):
    actual = repetition_counts(Texts.of(pa.array(texts, pa.string())), [2, 3, 6])
    assert pa.table(actual).to_pylist() == [
        expected_quality_counts(text, [2, 3, 6]) for text in texts
    ]


def test_edge_case_rows_match_reference(spark):
    evaluated_df = evaluate_quality_rules(documents(spark, edge_case_rows()))
    expected = [
        (doc_id, *expected_quality_counts(text).values())
        for doc_id, text in edge_case_rows()
    ]
    assert_rows(evaluated_df.select("doc_id", *expected_quality_counts("")), expected)


def test_each_rule_applies_its_threshold(spark):
    def make_unique_words(count: int, start: int = 0, width: int = 4) -> str:
        return " ".join(f"{number:0{width}}" for number in range(start, start + count))

    cases = [
        (make_unique_words(49), True, "too_short"),
        (make_unique_words(50), False, None),
        ("a " * 50 + make_unique_words(50), False, None),
        ("a " * 51 + make_unique_words(50), True, "repeated_words"),
        (f"{'x' * 200}\n" * 2 + make_unique_words(60), False, "repeated_lines"),
        (
            f"{make_unique_words(5, 100, 40)} {make_unique_words(60)} {make_unique_words(5, 100, 40)}",
            False,
            "repeated_5grams",
        ),
        (make_unique_words(60).replace(" ", " | "), False, "symbols"),
    ]
    evaluated_df = evaluate_quality_rules(
        documents(spark, [(doc_id, case[0]) for doc_id, case in enumerate(cases)])
    )
    expected = [
        (doc_id, failed, reason is None, reason)
        for doc_id, (_, failed, reason) in enumerate(cases)
    ]
    assert_rows(
        evaluated_df.select("doc_id", "base_failed", "kept", "reason"), expected
    )


def test_filter_preserves_passing_rows_without_shuffle(spark, capsys):
    docs_df = documents(
        spark,
        [
            (1, generate_text(90)),
            (1, generate_text(90)),
            (None, generate_text(60)),
            (2, None),
        ],
    )
    assert_rows(drop_low_quality(docs_df), docs_df.filter("text IS NOT NULL"))
    drop_low_quality(docs_df).explain()
    plan = capsys.readouterr().out
    assert plan.count("count_repetition(") == 1 and "Exchange" not in plan


def test_empty_input(spark):
    assert evaluate_quality_rules(documents(spark, [])).collect() == []
