"""Identify the language of web pages by combining text, HTML and URL signals with Bayes' rule.

    P(language | page)  ~  P(text | language) * P(declaration | language) * P(language | host)

The text model is naive Bayes on byte trigrams. The other two factors are estimated from the input
pages by aggregating the text model's predictions as soft votes. Priors are smoothed hierarchically:
host towards domain, domain towards top-level domain (TLD), and TLD towards the crawl-wide
distribution and its country's language. A page with little text therefore backs off to its site's
prior, and an unseen site to its TLD's.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerscore.errors import ConfigurationError
from offerscore.functions.columns import nested_literal
from offerscore.llm.documents import text_bytes
from offerscore.llm.kernels.arrays import offsets_to_group_ids
from offerscore.llm.kernels.text import SPACE, Texts
from offerscore.llm.vector_sums import sum_over_partitions
from offerscore.primitives.staging import checkpoint, stage

UNDETERMINED = "und"
MAX_LANGUAGES = 256
TRIGRAM_BITS = 15
CHUNK_BYTES = 2**18
# Country-code TLDs whose sites are mostly written in one language.
COUNTRY_TLDS = {
    "de": ("at", "de", "li"),
    "en": ("au", "ie", "nz", "uk", "us"),
    "es": ("ar", "cl", "es", "mx", "pe"),
    "fr": ("fr", "mc", "sn"),
    "it": ("it",),
    "ja": ("jp",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("br", "pt"),
    "ru": ("ru",),
    "zh": ("cn", "tw"),
}
HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:\s]*[^/?#:\s.])"
LANG_DECLARATION_PATTERNS = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([a-z]+)""",
    r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?([a-z]+)""",
)
# Matches entire comments and script, style, nav and footer elements, then any other tag or entity.
BOILERPLATE_PATTERN = r"(?is)<!--.*?(?:-->|\z)|<(script|style|nav|footer)\b.*?(?:</\1\s*>|\z)|<[^<>]*>|&#?\w+;"


class TextModel(NamedTuple):
    """Naive Bayes model holding per-language log probabilities of hashed byte trigrams."""

    languages: list[str]
    log_probabilities: np.ndarray

    def log_likelihoods(self, texts: Texts) -> np.ndarray:
        """Return log likelihoods with one row per text and one column per language.

        Each byte appears in three trigrams, so the sums are divided by three.
        """
        trigrams, text_ids = _hash_trigrams(texts)
        per_language = (
            log_probs.take(trigrams) for log_probs in self.log_probabilities
        )
        return (
            np.stack(
                [
                    np.bincount(text_ids, log_probs, len(texts))
                    for log_probs in per_language
                ],
                axis=1,
            )
            / 3
        )


@dataclass(frozen=True)
class SmoothingConfig:
    """Smoothing parameters for the priors and declaration likelihoods.

    ``pages`` is the weight of the parent level's prior, as a pseudo-count of pages. ``trust`` is
    the prior probability that a declaration or country-code TLD indicates the correct language.
    """

    pages: float = 5.0
    trust: float = 0.8


def train_text_model(docs: DataFrame) -> TextModel:
    """Train the model on the trigram counts of all full texts, grouped by ``lang``.

    Rows with a null ``lang`` are skipped. If no rows remain, the only language is ``und``.
    """
    labelled = docs.select(F.col("lang").cast("string"), text_bytes()).filter(
        F.isnotnull("lang")
    )
    language_rows = (
        labelled.select("lang").distinct().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(language_rows) > MAX_LANGUAGES:
        raise ConfigurationError(
            f"the documents name more than {MAX_LANGUAGES} languages"
        )
    languages = sorted(row["lang"] for row in language_rows) or [UNDETERMINED]
    shape = len(languages), 2**TRIGRAM_BITS

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros(shape)
        for batch in batches:
            for language in batch["lang"].unique():
                texts = Texts.of(
                    batch["text"].filter(pc.equal(batch["lang"], language))
                )
                language_counts = counts[languages.index(language.as_py())]
                for chunk in texts.portions(CHUNK_BYTES):
                    language_counts += np.bincount(
                        _hash_trigrams(chunk)[0], minlength=len(language_counts)
                    )
        return counts.ravel()

    counts = sum_over_partitions(labelled, count_trigrams, shape[0] * shape[1]).reshape(
        shape
    )
    # Interpolate with a uniform distribution so unseen trigrams score the same in every language.
    frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    return TextModel(languages, np.log(0.99 * frequencies + 0.01 / shape[1]))


def identify_languages(
    pages: DataFrame, model: TextModel, smoothing: SmoothingConfig = SmoothingConfig()
) -> DataFrame:
    """Return the most likely ``lang`` for each row of ``pages`` (``page_id``, ``url``, ``html``).

    ``confidence`` is that language's posterior probability. ``text_lang``, ``declared_lang``,
    ``host`` and ``suffix`` report the signals used. The host prior excludes the page's own text.

    Null, empty or unparseable signals are ignored, so a page with none gets the crawl-wide prior.
    Ties are broken alphabetically. Duplicate rows are each counted, extra columns are ignored,
    and empty input produces empty output.
    """
    languages = model.languages
    signals = stage(_extract_language_signals(pages, model))
    declared_index = F.coalesce(
        F.array_position(F.lit(languages), F.col("declared_lang")), F.lit(0)
    )
    votes = np.zeros((len(languages) + 1, len(languages)))
    for index, total in _sum_votes(signals, [declared_index], len(languages)).collect():
        votes[index] = total

    host_votes = _aggregate_host_votes(signals, len(languages))
    prior = _tld_prior(votes.sum(axis=0), languages, smoothing.trust)
    scored = signals.join(host_votes, "host", "left").withColumn("prior", prior)
    for level in ("suffix", "domain", "host"):
        scored = scored.withColumn("prior", _smoothed_prior(level, smoothing.pages))
    declaration_probs = nested_literal(
        _declaration_likelihoods(votes, smoothing), "array<array<double>>"
    )
    joint = F.zip_with(
        "prior", declaration_probs[declared_index.cast("int")], lambda a, b: a * b
    )
    scored = scored.withColumn(
        "joint", F.zip_with(joint, "likelihoods", lambda a, b: a * b)
    )
    return scored.select(
        "page_id",
        _most_likely_language("joint", languages).alias("lang"),
        (F.array_max("joint") / _array_sum("joint")).alias("confidence"),
        F.when(
            _array_sum("votes") > 0, _most_likely_language("votes", languages)
        ).alias("text_lang"),
        "declared_lang",
        "host",
        "suffix",
    )


def _hash_trigrams(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and text index of the trigram centred on each letter byte.

    Non-ASCII bytes count as letters. Non-letters are treated as spaces.
    """
    data = texts.lowered().data
    is_letter = (data - ord("a") < 26) | (data >= 0x80)
    middle = np.where(is_letter, data, SPACE).astype(np.uint32)
    before = np.roll(middle, 1)
    after = np.roll(middle, -1)
    non_empty = texts.sizes > 0
    before[texts.offsets[:-1][non_empty]] = after[texts.offsets[1:][non_empty] - 1] = (
        SPACE
    )
    hashes = (before << 16 | middle << 8 | after) * np.uint32(
        0x9E3779B1
    ) >> 32 - TRIGRAM_BITS
    return (
        hashes[is_letter].astype(np.intp),
        offsets_to_group_ids(texts.offsets)[is_letter],
    )


def _extract_language_signals(pages: DataFrame, model: TextModel) -> DataFrame:
    """Extract each page's URL components, declared language and text likelihoods.

    ``likelihoods`` sum to 1. ``votes`` has the same values, or zeros if the text is uninformative.
    """

    @F.arrow_udf("array<double>")
    def compute_likelihoods(texts: pa.Array) -> pa.Array:
        log_likelihoods = np.vstack(
            [*map(model.log_likelihoods, Texts.of(texts).portions(CHUNK_BYTES))]
        )
        scaled = np.exp(log_likelihoods - log_likelihoods.max(axis=1, keepdims=True))
        probs = (scaled / scaled.sum(axis=1, keepdims=True)).ravel()
        return pa.FixedSizeListArray.from_arrays(probs, scaled.shape[1]).cast(
            pa.list_(pa.float64())
        )

    def extract_or_null(column: Column, pattern: str) -> Column:
        return F.nullif(F.regexp_extract(column, pattern, 1), F.lit(""))

    html = F.col("html").cast("string")
    host = F.col("host")
    parsed = pages.select(
        "page_id",
        extract_or_null(F.lower("url"), HOST_PATTERN).alias("host"),
        F.lower(
            F.coalesce(
                *[
                    extract_or_null(html, pattern)
                    for pattern in LANG_DECLARATION_PATTERNS
                ]
            )
        ).alias("declared_lang"),
        compute_likelihoods(F.regexp_replace(html, BOILERPLATE_PATTERN, " ")).alias(
            "likelihoods"
        ),
    )
    is_informative = (F.array_max("likelihoods") > F.array_min("likelihoods")).cast(
        "int"
    )
    return parsed.select(
        "*",
        F.substring_index(host, ".", -2).alias("domain"),
        F.substring_index(host, ".", -1).alias("suffix"),
        F.transform("likelihoods", lambda prob: prob * is_informative).alias("votes"),
    )


def _sum_votes(df: DataFrame, keys: list[Column | str], n_languages: int) -> DataFrame:
    sums = [F.sum(F.col("votes")[i]) for i in range(n_languages)]
    return df.groupBy(*keys).agg(F.array(*sums).alias("votes"))


def _aggregate_host_votes(signals: DataFrame, n_languages: int) -> DataFrame:
    """Return the host, domain and TLD vote totals per host. Map-side aggregation handles skew."""
    host_votes = checkpoint(
        _sum_votes(signals, ["host", "domain", "suffix"], n_languages)
    )
    joined = host_votes.withColumnRenamed("votes", "host_votes")
    for level in ("domain", "suffix"):
        level_votes = checkpoint(_sum_votes(host_votes, [level], n_languages)).toDF(
            level, f"{level}_votes"
        )
        joined = joined.join(level_votes, level)
    return joined.drop("domain", "suffix")


def _tld_prior(votes: np.ndarray, languages: list[str], tld_weight: float) -> Column:
    """Return the crawl-wide language prior, weighted towards the TLD's language if it has one."""
    crawl_prior = (votes + 1) / (votes + 1).sum()
    tld_cases = [
        F.when(
            F.col("suffix").isin(*COUNTRY_TLDS[language]), F.lit(country_prior.tolist())
        )
        for language, country_prior in zip(
            languages,
            tld_weight * np.eye(len(crawl_prior)) + (1 - tld_weight) * crawl_prior,
            strict=True,
        )
        if language in COUNTRY_TLDS
    ]
    return F.coalesce(*tld_cases, F.lit(crawl_prior.tolist()))


def _smoothed_prior(level: str, pseudo_count: float) -> Column:
    """Apply Dirichlet smoothing to a group's leave-one-out votes, using the current ``prior``."""
    group_votes = F.coalesce(f"{level}_votes", "votes")
    other_votes = F.zip_with(
        group_votes, "votes", lambda total, own: F.greatest(total - own, F.lit(0.0))
    )
    total_weight = _array_sum(group_votes) - _array_sum("votes") + pseudo_count
    return F.zip_with(
        other_votes,
        "prior",
        lambda votes, prior: (votes + pseudo_count * prior) / total_weight,
    )


def _declaration_likelihoods(
    votes: np.ndarray, smoothing: SmoothingConfig
) -> list[list[float]]:
    """Return P(declaration | language) with one row per declaration. Row 0 is for no declaration."""
    n_languages = votes.shape[1]
    prior = smoothing.trust * np.eye(n_languages) + (1 - smoothing.trust) / n_languages
    smoothed_counts = votes[1:] + smoothing.pages * prior
    return [
        [1.0] * n_languages,
        *(smoothed_counts / smoothed_counts.sum(axis=0)).tolist(),
    ]


def _array_sum(column: Column | str) -> Column:
    return F.aggregate(column, F.lit(0.0), lambda acc, x: acc + x)


def _most_likely_language(scores_col: str, languages: list[str]) -> Column:
    return F.element_at(
        F.lit(languages),
        F.array_position(scores_col, F.array_max(scores_col)).cast("int"),
    )
