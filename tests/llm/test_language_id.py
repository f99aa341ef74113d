"""Tests for each signal used in language identification. All pages and hosts are synthetic."""

import pytest
from pyspark.sql import functions as F

from offerscore.llm.documents import is_held_out
from offerscore.llm.language_id import (
    UNDETERMINED,
    identify_languages,
    train_text_model,
)
from offerscore.llm.recipe import read_corpus_table
from tests.llm.corpus import documents
from tests.support import assert_rows

TEXTS = {
    "de": "der hund und die katze sind nicht in dem haus ",
    "en": "the dog and the cat are not within this house ",
    "fr": "le chien et le chat ne sont pas dans la maison ",
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [(None, text, language) for language, text in TEXTS.items()]
    rows += [(1, "x", None), (2, None, "de")]
    return train_text_model(documents(spark, rows, "lang string"))


def pages(spark, rows):
    df = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    return df.withColumns(
        dict.fromkeys(["lang", "host", "votes", "prior"], F.lit("extra"))
    )


def test_identifies_language_from_each_signal(spark, model):
    english = [(0, f"http://site{i}.test/", TEXTS["en"]) for i in range(60)]
    french = [(0, "http://blog.mots.test/", f'<html lang="fr">{TEXTS["fr"]}')] * 20
    german = [(0, "http://de.mots.test/", TEXTS["de"])] * 8
    boilerplate = f"<script>'</p>{TEXTS['en'] * 9}</script><!--{TEXTS['en']}--><nav>{TEXTS['en']}</nav>"
    cases = [
        (
            "de",
            "http://blog.mots.test",
            f'<html lang="fr">{boilerplate}{TEXTS["de"] * 5000}',
        ),
        ("de", "http://new.invalid", "<HTML xml:lang='DE-at'>"),
        ("de", None, '<meta content="de" http-equiv="Content-Language">'),
        ("fr", "HTTPS://user@Blog.Mots.test.:8080/x?y", "<p>123</p>"),
        ("de", "de.mots.test", ""),
        ("fr", "http://shop.mots.test/", None),
        ("de", "http://example.de/", "<<<<script"),
        ("en", "?", '<html lang="xx">'),
        ("en", None, None),
    ]
    case_rows = [(page_id, *case[1:]) for page_id, case in enumerate(cases, 1)]
    result_df = identify_languages(
        pages(spark, english + french + german + case_rows), model
    )
    expected = [(page_id, case[0]) for page_id, case in enumerate(cases, 1)]
    assert_rows(result_df.filter("page_id > 0").select("page_id", "lang"), expected)
    assert result_df.filter("confidence BETWEEN 1 / 3 AND 1").count() == 88 + len(cases)


def test_tie_resolves_to_first_language(spark, model):
    result_df = identify_languages(pages(spark, [(None, None, None)] * 2), model)
    assert_rows(result_df, [(None, "de", 1 / 3, None, None, None, None)] * 2)


@pytest.mark.parametrize("rows", [[], [(1, "http://a.test", "words")]])
def test_language_is_undetermined_without_training_data(spark, rows):
    empty_model = train_text_model(documents(spark, [], "lang string"))
    result_df = identify_languages(pages(spark, rows), empty_model)
    assert_rows(result_df.select("lang"), [(UNDETERMINED,)] * len(rows))


def test_held_out_accuracy_on_text_alone(spark, sample_corpus):
    docs_df = read_corpus_table(spark, sample_corpus)
    held_out_df = docs_df.filter(is_held_out(3)).selectExpr(
        "lang AS page_id", "'' AS url", "text AS html"
    )
    result_df = identify_languages(
        held_out_df, train_text_model(docs_df.filter(~is_held_out(3)))
    )
    assert (
        result_df.agg(F.avg((F.col("page_id") == F.col("lang")).cast("int"))).first()[0]
        >= 0.97
    )
