"""Filter out documents that are too short or have a high fraction of repeated content.

The metrics follow Rae et al., "Scaling Language Models" (2021). Each row is evaluated
independently in the scan task, so no shuffle is needed.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce
from operator import or_

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerscore.llm.documents import doc_id, unique_column_name, text_bytes
from offerscore.llm.kernels.repetition import repetition_counts
from offerscore.llm.kernels.text import Texts

CHUNK_BYTES = 2**19
BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for the quality rules. A document exactly at a threshold passes.

    Character percentages are relative to the number of code points in words. The defaults
    tolerate a header or footer that appears twice.
    """

    min_words: int = 50
    repeat_word_percent: int = 50
    dup_line_percent: int = 30
    dup_ngram_percent: Mapping[int, int] = field(
        default_factory=lambda: {5: 50, 7: 47, 10: 45}
    )
    symbols_per_100_words: int = 25

    def base_failures(self, counts: Column) -> dict[str, Column]:
        """Return the failure conditions of the two word-level rules, keyed by rejection reason."""
        n_words = counts["n_words"]
        return {
            "too_short": n_words < self.min_words,
            "repeated_words": 100 * counts["n_repeat_words"]
            > self.repeat_word_percent * n_words,
        }

    def reason(self, counts: Column) -> Column:
        """Return the name of the first rule a document fails, or null if it passes all rules."""
        limits = {"line": self.dup_line_percent}
        limits |= {f"{n}gram": limit for n, limit in self.dup_ngram_percent.items()}
        failures = self.base_failures(counts) | {
            f"repeated_{unit}s": 100 * counts[f"dup_{unit}_chars"]
            > limit * counts["word_chars"]
            for unit, limit in limits.items()
        }
        allowed_symbols = self.symbols_per_100_words * counts["n_words"]
        failures["symbols"] = 100 * counts["n_symbols"] > allowed_symbols
        return F.coalesce(*[F.when(failed, name) for name, failed in failures.items()])


def evaluate_quality_rules(
    docs: DataFrame, rules: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Return ``doc_id``, counts, ``base_failed``, ``kept`` and ``reason`` for each row of ``docs``.

    ``n_repeat_words`` and ``dup_<n>gram_chars`` cover every occurrence of an n-gram that appears
    more than once in a text. ``n_dup_lines`` and ``dup_line_chars`` cover non-blank lines that
    duplicate an earlier line. Matching is case-sensitive. A null or empty text has all-zero counts
    and fails as too short. Duplicate rows and null ids are evaluated like any other row, and extra
    columns are ignored.
    """
    counts = F.col("counts")
    return docs.select(
        doc_id(), _compute_repetition_counts(rules).alias("counts")
    ).select(
        "doc_id",
        *[counts[name].alias(name) for name in BASE_COUNTS],
        reduce(or_, rules.base_failures(counts).values()).alias("base_failed"),
        rules.reason(counts).isNull().alias("kept"),
        rules.reason(counts).alias("reason"),
        *[counts[name].alias(name) for name in _coverage_column_names(rules)],
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality_rules``, with all their columns unchanged."""
    counts_col = unique_column_name(docs, "counts")
    with_counts = docs.withColumn(counts_col, _compute_repetition_counts(rules))
    return with_counts.filter(rules.reason(F.col(counts_col)).isNull()).drop(counts_col)


def _coverage_column_names(rules: QualityThresholds) -> list[str]:
    return ["dup_line_chars", *[f"dup_{n}gram_chars" for n in rules.dup_ngram_percent]]


def _compute_repetition_counts(rules: QualityThresholds) -> Column:
    field_names = [*BASE_COUNTS, *_coverage_column_names(rules)]
    ngram_sizes = list(rules.dup_ngram_percent)

    @F.arrow_udf(", ".join(f"{name} bigint" for name in field_names))
    def count_repetition(texts: pa.Array) -> pa.Array:
        chunk_counts = (
            repetition_counts(chunk, ngram_sizes)
            for chunk in Texts.of(texts).portions(CHUNK_BYTES)
        )
        return (
            pa.concat_batches([*map(pa.record_batch, chunk_counts)])
            .select(field_names)
            .to_struct_array()
        )

    return count_repetition(text_bytes())
